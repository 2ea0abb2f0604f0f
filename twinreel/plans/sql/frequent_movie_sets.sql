-- uses: viewers
WITH RECURSIVE counted AS (
    SELECT *, (SELECT count(DISTINCT user_id) FROM viewers) AS n_all, count(*) OVER (PARTITION BY movie_id) AS n_users
    FROM viewers
), frequent AS (
    SELECT * FROM counted WHERE n_users >= 8 AND 50 * n_users >= n_all
), sets AS (
    SELECT user_id, movie_id::VARCHAR AS movie_ids, movie_id AS highest, 1 AS set_size, n_users, n_all FROM frequent
    UNION ALL
    SELECT s.user_id, s.movie_ids || ',' || f.movie_id, f.movie_id, s.set_size + 1,
           count(*) OVER (PARTITION BY s.movie_ids, f.movie_id) AS n, s.n_all
    FROM sets s JOIN frequent f ON f.user_id = s.user_id AND f.movie_id > s.highest
    QUALIFY n >= 8 AND 50 * n >= s.n_all
)
SELECT DISTINCT movie_ids, set_size, n_users, n_users / n_all AS support FROM sets WHERE set_size >= 2
