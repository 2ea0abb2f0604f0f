-- uses: kept_topic_events
SELECT DISTINCT user_id, movie_id, event_type, event_payload, event_time
FROM kept_topic_events
WHERE event_time IS NOT NULL
