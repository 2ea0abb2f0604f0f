-- uses: csv_events as batch_input, batch_results, stream_results
SELECT result_table AS table_name,
       CASE WHEN length(event_type) > 6 THEN 'event_type_too_long'
            WHEN round_even(payload, 0) NOT BETWEEN -2147483648 AND 2147483647
            THEN if(result_table LIKE 'alljoined%', 'event_payload_too_large', 'avg_payload_too_large')
       END AS reason,
       count(*) AS row_count
FROM (FROM batch_results UNION ALL FROM stream_results)
WHERE reason IS NOT NULL
GROUP BY ALL
