-- uses: kept_topic_events
SELECT partition_id, msg_offset, user_id, movie_name, movie_year, movie_score, event_type, event_payload, event_time
FROM kept_topic_events JOIN movies USING (movie_id)
