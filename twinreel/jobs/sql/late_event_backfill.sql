-- uses: history, topic_events
SELECT event_time::DATE AS event_date, movie_id, event_type,
       count(*) AS n_events, count(*) FILTER (is_late) AS n_late, avg(payload) AS avg_payload
FROM (
    SELECT user_id, movie_id, event_type, event_payload::DOUBLE AS payload, event_time, false AS is_late FROM history
    UNION ALL
    SELECT user_id, movie_id, event_type, event_payload, event_time, true
    FROM topic_events WHERE arrived_at >= TIMESTAMP '2024-04-01'
)
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND event_type IN ('watch', 'rate') AND payload IS NOT NULL
  AND event_time < TIMESTAMP '2024-04-01'
GROUP BY ALL
