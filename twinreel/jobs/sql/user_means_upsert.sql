-- uses: history, csv_events
SELECT user_id, event_type, count(*) AS n_events, avg(event_payload) AS avg_payload, max(delivery) AS last_delivery
FROM (
    SELECT user_id, movie_id, event_type, event_payload, 0 AS delivery
    FROM history WHERE event_time < TIMESTAMP '2024-04-01'
    UNION ALL
    SELECT user_id, movie_id, event_type, event_payload, CASE WHEN file_id % 2 = 0 THEN 2 ELSE 1 END
    FROM csv_events WHERE event_time >= TIMESTAMP '2024-04-01'
)
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND event_type IN ('watch', 'rate') AND event_payload IS NOT NULL
GROUP BY ALL
