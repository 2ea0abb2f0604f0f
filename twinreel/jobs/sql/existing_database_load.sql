-- uses: csv_events as batch_input, batch_results
SELECT * REPLACE (TRY_CAST(round_even(payload, 0) AS INT) AS payload),
       CASE WHEN user_id NOT BETWEEN -2147483648 AND 2147483647 THEN 'user_id'
            WHEN length(movie_name) > 64 THEN 'movie_name'
            WHEN length(event_type) > 6 THEN 'event_type'
            WHEN round_even(r.payload, 0) NOT BETWEEN -2147483648 AND 2147483647 THEN 'payload'
       END AS rejected_for
FROM batch_results r
