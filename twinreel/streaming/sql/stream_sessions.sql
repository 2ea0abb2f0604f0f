-- uses: kept_topic_events
WITH marked AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER in_order + INTERVAL 30 MINUTES, true) AS opens
    FROM kept_topic_events
    WHERE event_time IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY event_time)
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS n_events, count(DISTINCT movie_id) AS n_movies
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY event_time) AS session_no FROM marked)
GROUP BY user_id, session_no
HAVING session_end + INTERVAL 30 MINUTES <= (SELECT max(event_time) FROM marked) - INTERVAL 20 SECONDS
