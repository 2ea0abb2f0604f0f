-- Every message of the topic, with its text fields and their typed values.
SELECT partition_id, msg_offset, arrived_at, msg_value, fields,
       CASE WHEN regexp_full_match(fields[1], ' *[+-]?[0-9]+ *') THEN TRY_CAST(fields[1] AS BIGINT) END AS user_id,
       CASE WHEN regexp_full_match(fields[2], ' *[+-]?[0-9]+ *') THEN TRY_CAST(fields[2] AS BIGINT) END AS movie_id,
       nullif(fields[3], '') AS event_type,
       CASE WHEN regexp_full_match(fields[4], ' *[+-]?[0-9]+ *') THEN TRY_CAST(fields[4] AS INT) END AS event_payload,
       CASE WHEN length(fields[5]) = 19 AND TRY_CAST(fields[5] AS TIMESTAMP)::VARCHAR = fields[5]
            THEN TRY_CAST(fields[5] AS TIMESTAMP) END AS event_time
FROM (SELECT *, string_split(try(decode(msg_value)), ',') AS fields FROM topic_messages)
