-- uses: audience_overlaps
WITH RECURSIVE links AS (
    SELECT movie_id, other_movie_id FROM audience_overlaps WHERE 5 * n_common >= n_either
), reachable AS (
    SELECT DISTINCT movie_id, movie_id AS reached FROM viewers
    UNION
    SELECT r.movie_id, l.other_movie_id FROM reachable r JOIN links l ON l.movie_id = r.reached
)
SELECT movie_id, min(reached) AS cluster_id, count(*) AS cluster_size,
       (SELECT count(*) FROM links l WHERE l.movie_id = r.movie_id) AS n_links
FROM reachable r
GROUP BY movie_id
