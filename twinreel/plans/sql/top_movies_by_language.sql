-- uses: latest_ratings
SELECT language AS movie_language,
       (row_number() OVER (PARTITION BY language ORDER BY round(damped_rating, 9) DESC, movie_id))::INT AS place,
       movie_id, movie_name, n_ratings, damped_rating
FROM (
    SELECT lower(trim(movie_language, ' ')) AS language, movie_id, movie_name, count(*) AS n_ratings,
           (sum(rating) + 10 * (SELECT avg(rating) FROM latest_ratings)) / (count(*) + 10) AS damped_rating
    FROM latest_ratings JOIN movies USING (movie_id)
    GROUP BY language, movie_id, movie_name
)
WHERE language <> ''
QUALIFY place <= 10
