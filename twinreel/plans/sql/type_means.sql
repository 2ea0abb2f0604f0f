-- uses: history_fills
SELECT h.event_type, count(*) AS n_events, count(event_payload) AS n_payloads, avg(event_payload) AS avg_payload,
       fill_value
FROM history h LEFT JOIN history_fills f ON f.event_type = h.event_type
GROUP BY ALL
