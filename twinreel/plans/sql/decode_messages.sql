-- uses: topic_events
SELECT partition_id, msg_offset, user_id, movie_id, event_type, event_payload, event_time FROM topic_events
