-- uses: watch_steps
SELECT movie_id, (row_number() OVER (PARTITION BY movie_id ORDER BY n_steps DESC, next_movie_id))::INT AS place,
       next_movie_id, n_steps, n_steps / sum(n_steps) OVER (PARTITION BY movie_id) AS step_share
FROM watch_steps
QUALIFY place <= 5
