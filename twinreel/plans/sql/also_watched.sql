-- uses: audience_overlaps
SELECT movie_id,
       (row_number() OVER (PARTITION BY movie_id ORDER BY n_common / n_either DESC, other_movie_id))::INT AS place,
       other_movie_id, n_common, n_common / n_either AS similarity
FROM audience_overlaps
QUALIFY place <= 10
