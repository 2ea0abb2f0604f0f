-- uses: csv_events, kept_topic_events
WITH c AS (
    SELECT user_id, movie_id, event_type, event_payload::DOUBLE, event_time
    FROM csv_events WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
), t AS (
    SELECT user_id, movie_id, event_type, event_payload::DOUBLE, event_time FROM kept_topic_events
)
SELECT event_time::DATE AS event_date, count(*) FILTER (side = 'both') AS in_both,
       count(*) FILTER (side = 'csv') AS only_csv, count(*) FILTER (side = 'topic') AS only_topic
FROM (
    SELECT event_time, 'both' AS side FROM (SELECT * FROM c INTERSECT ALL SELECT * FROM t)
    UNION ALL SELECT event_time, 'csv' FROM (SELECT * FROM c EXCEPT ALL SELECT * FROM t)
    UNION ALL SELECT event_time, 'topic' FROM (SELECT * FROM t EXCEPT ALL SELECT * FROM c)
)
GROUP BY ALL
