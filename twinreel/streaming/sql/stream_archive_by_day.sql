-- uses: topic_events
SELECT event_time::DATE AS event_date, partition_id, count(*) AS n_messages,
       count(*) FILTER (user_id IS NOT NULL AND movie_id IS NOT NULL) AS n_with_ids,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       sum(coalesce(octet_length(msg_value), 0))::BIGINT AS n_bytes
FROM topic_events
GROUP BY ALL
