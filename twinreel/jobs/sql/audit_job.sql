-- uses: csv_events as batch_input, stored_batch_results, stored_stream_results
SELECT table_name, count(result_table) AS row_count
FROM unnest(['movies', 'alljoined_batch', 'usergrouped_batch', 'moviegrouped_batch',
             'alljoined_stream', 'usergrouped_stream', 'moviegrouped_stream']) AS t(table_name)
LEFT JOIN (
    SELECT result_table FROM stored_batch_results
    UNION ALL SELECT result_table FROM stored_stream_results
    UNION ALL SELECT 'movies' FROM movies
) ON result_table = table_name
GROUP BY table_name
