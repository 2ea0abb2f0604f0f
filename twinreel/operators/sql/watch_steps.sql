-- How often users went straight from one movie to another.
-- uses: watches
SELECT movie_id, next_movie_id, count(*) AS n_steps
FROM (
    SELECT movie_id, lead(movie_id) OVER (PARTITION BY user_id ORDER BY event_time, movie_id) AS next_movie_id
    FROM watches
    WHERE event_time IS NOT NULL
)
WHERE movie_id <> next_movie_id
GROUP BY ALL
