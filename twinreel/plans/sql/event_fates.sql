-- uses: csv_events as batch_input, cleaned_batch_input, topic_events
WITH events AS (
    SELECT 'alljoined_batch' AS table_name, user_id, movie_id, event_type, tenths / 10 AS payload
    FROM cleaned_batch_input
    UNION ALL
    SELECT 'alljoined_batch', user_id, movie_id, event_type, NULL FROM batch_input
    WHERE user_id IS NULL OR movie_id IS NULL
    UNION ALL
    SELECT 'alljoined_stream', user_id, movie_id, event_type, event_payload FROM topic_events
)
SELECT table_name,
       CASE WHEN user_id IS NULL OR movie_id IS NULL THEN 'missing_id'
            WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_movie'
            WHEN length(event_type) > 6 THEN 'event_type_too_long'
            WHEN round_even(payload, 0) NOT BETWEEN -2147483648 AND 2147483647 THEN 'event_payload_too_large'
            ELSE 'stored'
       END AS fate,
       count(*) AS n_events
FROM events
GROUP BY table_name, fate
