-- uses: watches
WITH weeks AS (
    SELECT date_trunc('week', event_time)::DATE AS week_start, movie_id, movie_name, count(DISTINCT user_id) AS n
    FROM watches JOIN movies USING (movie_id)
    WHERE event_time IS NOT NULL
    GROUP BY ALL
)
SELECT w.week_start,
       (row_number() OVER (PARTITION BY w.week_start ORDER BY w.n - coalesce(p.n, 0) DESC, w.movie_id))::INT AS place,
       w.movie_id, w.movie_name, w.n AS n_viewers, coalesce(p.n, 0) AS previous_viewers
FROM weeks w LEFT JOIN weeks p ON p.movie_id = w.movie_id AND p.week_start = w.week_start - 7
WHERE w.n > coalesce(p.n, 0)
QUALIFY place <= 10
