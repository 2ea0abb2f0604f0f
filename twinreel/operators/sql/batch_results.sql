-- The rows of the three batch tables, before they are checked against the tables' columns.
-- uses: cleaned_batch_input
SELECT 'alljoined_batch' AS result_table, user_id, movie_name, movie_year, movie_score, event_type,
       tenths / 10 AS payload, event_time
FROM cleaned_batch_input JOIN movies USING (movie_id)
UNION ALL
SELECT 'usergrouped_batch', user_id, NULL, NULL, NULL, event_type, sum(tenths) / (10 * count(tenths)), NULL
FROM cleaned_batch_input
GROUP BY user_id, event_type
UNION ALL
SELECT 'moviegrouped_batch', NULL, movie_name, movie_year, movie_score, event_type,
       sum(tenths) / (10 * count(tenths)), NULL
FROM cleaned_batch_input JOIN movies USING (movie_id)
GROUP BY movie_id, movie_name, movie_year, movie_score, event_type
