-- The rows of the three stream tables for one backlog, before they are checked against the tables' columns.
-- uses: kept_topic_events
WITH closed AS (
    SELECT * FROM kept_topic_events
    WHERE event_time <= (SELECT max(event_time) FROM kept_topic_events) - INTERVAL 20 SECONDS
)
SELECT 'alljoined_stream' AS result_table, user_id, movie_name, movie_year, movie_score, event_type,
       event_payload::DOUBLE AS payload, event_time
FROM kept_topic_events JOIN movies USING (movie_id)
UNION ALL
SELECT 'usergrouped_stream', user_id, NULL, NULL, NULL, event_type, avg(event_payload), event_time
FROM closed
GROUP BY user_id, event_type, event_time
UNION ALL
SELECT 'moviegrouped_stream', NULL, movie_name, movie_year, movie_score, event_type, avg(event_payload), event_time
FROM closed JOIN movies USING (movie_id)
GROUP BY movie_id, movie_name, movie_year, movie_score, event_type, event_time
