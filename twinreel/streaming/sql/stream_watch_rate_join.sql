-- uses: kept_topic_events
SELECT r.partition_id AS rate_partition, r.msg_offset AS rate_offset,
       w.partition_id AS watch_partition, w.msg_offset AS watch_offset, user_id, movie_id,
       r.event_payload AS rating, w.event_payload AS watch_percent,
       date_diff('second', w.event_time, r.event_time) AS seconds_between
FROM kept_topic_events r JOIN kept_topic_events w USING (user_id, movie_id)
WHERE r.event_type = 'rate' AND w.event_type = 'watch' AND seconds_between BETWEEN 0 AND 3600
