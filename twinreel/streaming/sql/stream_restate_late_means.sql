-- uses: kept_topic_events
SELECT movie_id, event_type, event_time, count(*) AS n_events, avg(event_payload) AS avg_payload
FROM kept_topic_events
WHERE event_time <= (SELECT max(event_time) FROM kept_topic_events) - INTERVAL 20 SECONDS
GROUP BY ALL
