-- uses: kept_topic_events
SELECT user_id, movie_id, event_payload AS percent_reached, event_time AS last_time
FROM kept_topic_events
WHERE event_type = 'watch' AND event_time IS NOT NULL AND event_payload BETWEEN 1 AND 100
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY event_time DESC, event_payload DESC) = 1
    AND event_payload < 90
