WITH files AS (
    SELECT file_id, count(*) AS n_lines, list((line_no, line_text) ORDER BY line_no) AS content
    FROM csv_lines
    WHERE line_no <> 1
    GROUP BY file_id
)
SELECT file_id, min(file_id) OVER (PARTITION BY content) AS first_file_id, n_lines
FROM files
QUALIFY file_id > first_file_id
