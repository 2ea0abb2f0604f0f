-- uses: csv_events
SELECT file_id, line_no,
       CASE WHEN len(fields) <> 5 THEN 'field_count'
            WHEN (fields[1] <> '' AND user_id IS NULL) OR (fields[2] <> '' AND movie_id IS NULL)
              OR (fields[4] <> '' AND event_payload IS NULL) OR (fields[5] <> '' AND event_time IS NULL)
                THEN 'unreadable'
            WHEN user_id IS NULL OR movie_id IS NULL THEN 'missing_id'
            WHEN event_time IS NULL THEN 'missing_time'
            WHEN fields[3] NOT IN ('watch', 'rate') THEN 'unknown_type'
            WHEN event_payload NOT BETWEEN 1 AND if(event_type = 'watch', 100, 10) THEN 'out_of_range'
       END AS reason,
       line_text
FROM csv_events
WHERE reason IS NOT NULL
