SELECT partition_id, lag(msg_offset) OVER (PARTITION BY partition_id ORDER BY msg_offset) + 1 AS first_missing,
       msg_offset - 1 AS last_missing, msg_offset - first_missing AS n_missing, arrived_at AS resumed_at
FROM topic_messages
QUALIFY n_missing > 0
