-- uses: history, csv_events
SELECT *, 'history' AS origin FROM history
UNION ALL
SELECT *, 'csv'
FROM (
    SELECT user_id, movie_id, event_type, event_payload, event_time
    FROM csv_events
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND event_time IS NOT NULL
    EXCEPT
    SELECT * FROM history
)
