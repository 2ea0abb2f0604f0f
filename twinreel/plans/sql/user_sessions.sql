-- uses: activity
WITH marked AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER in_order + INTERVAL 30 MINUTES, true) AS opens
    FROM activity
    WINDOW in_order AS (PARTITION BY user_id ORDER BY event_time)
)
SELECT user_id, session_no, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS n_events,
       count(DISTINCT movie_id) AS n_movies, count(*) FILTER (event_type = 'rate') AS n_ratings
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_time) AS session_no FROM marked)
GROUP BY ALL
