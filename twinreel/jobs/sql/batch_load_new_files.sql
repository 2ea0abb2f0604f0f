-- uses: csv_events
SELECT file_id, CASE WHEN file_id % 2 = 0 THEN 2 ELSE 1 END AS wave, count(line_no) AS rows_read,
       count(*) FILTER (user_id IS NOT NULL AND movie_id IS NOT NULL) AS rows_stored
FROM (SELECT DISTINCT file_id FROM csv_lines) LEFT JOIN csv_events USING (file_id)
GROUP BY file_id
