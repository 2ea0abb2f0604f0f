-- uses: latest_ratings
SELECT movie_id, (row_number() OVER strongest_first)::INT AS place, other_movie_id, n_common, correlation
FROM (
    SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS n_common, corr(a.rating, b.rating) AS correlation
    FROM latest_ratings a JOIN latest_ratings b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY ALL
    HAVING count(*) >= 5 AND min(a.rating) < max(a.rating) AND min(b.rating) < max(b.rating)
)
WHERE round(correlation, 9) > 0
WINDOW strongest_first AS (PARTITION BY movie_id ORDER BY round(correlation, 9) DESC, n_common DESC, other_movie_id)
QUALIFY place <= 10
