-- The topic's events that have both ids.
-- uses: topic_events
SELECT * EXCLUDE (msg_value, fields) FROM topic_events WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
