-- uses: audience_overlaps
WITH neighbours AS (
    SELECT movie_id, other_movie_id, n_common / n_either AS similarity
    FROM audience_overlaps
    WHERE movie_id IN (SELECT movie_id FROM movies) AND other_movie_id IN (SELECT movie_id FROM movies)
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, other_movie_id) <= 20
), candidates AS (
    SELECT user_id, other_movie_id AS movie_id, sum(similarity) AS score
    FROM viewers JOIN neighbours USING (movie_id)
    GROUP BY user_id, other_movie_id
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id))::INT AS place,
       movie_id, score
FROM candidates ANTI JOIN viewers USING (user_id, movie_id)
QUALIFY place <= 10
