-- Both directions of every pair of movies with three or more shared viewers.
-- uses: viewers
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS n_viewers FROM viewers)
SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS n_common,
       a.n_viewers + b.n_viewers - count(*) AS n_either
FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
GROUP BY a.movie_id, b.movie_id, a.n_viewers, b.n_viewers
HAVING count(*) >= 3
