-- uses: kept_topic_events, history_fills
SELECT partition_id, msg_offset, user_id, movie_id, e.event_type,
       CASE WHEN e.event_type IN ('watch', 'rate') THEN coalesce(event_payload, fill_value) END AS event_payload,
       event_time, e.event_payload IS NULL AND fill_value IS NOT NULL AS was_filled
FROM kept_topic_events e LEFT JOIN history_fills f ON f.event_type = e.event_type
