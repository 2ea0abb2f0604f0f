-- uses: kept_topic_events
SELECT user_id, event_type, count(*) AS n_events, avg(event_payload) AS avg_payload, max(event_time) AS last_time
FROM kept_topic_events
WHERE event_type IN ('watch', 'rate')
GROUP BY ALL
