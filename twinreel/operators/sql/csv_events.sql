-- Every event line of the CSV files, with its text fields and their typed values.
SELECT file_id, line_no, line_text, fields,
       CASE WHEN regexp_full_match(fields[1], '[+-]?[0-9]+') THEN TRY_CAST(fields[1] AS BIGINT) END AS user_id,
       CASE WHEN regexp_full_match(fields[2], '[+-]?[0-9]+') THEN TRY_CAST(fields[2] AS BIGINT) END AS movie_id,
       nullif(fields[3], '') AS event_type,
       CASE WHEN regexp_full_match(fields[4], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(TRY_CAST(fields[4] AS FLOAT))
            THEN TRY_CAST(fields[4] AS FLOAT) END AS event_payload,
       CASE WHEN length(fields[5]) = 19 AND TRY_CAST(fields[5] AS TIMESTAMP)::VARCHAR = fields[5]
            THEN TRY_CAST(fields[5] AS TIMESTAMP) END AS event_time
FROM (
    SELECT *, [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
               FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM csv_lines
    WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
)
