-- uses: kept_topic_events
WITH changes AS (
    SELECT * FROM movie_feed
    WHERE changed_at < TIMESTAMP '2024-04-01'
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY changed_at DESC, change_id DESC) = 1
), catalogs AS (
    SELECT 1 AS catalog_no, movie_id, movie_name, movie_year, movie_score FROM movies
    UNION ALL
    SELECT 2, movie_id, movie_name, movie_year, movie_score FROM movies ANTI JOIN changes USING (movie_id)
    UNION ALL
    SELECT 2, movie_id, movie_name, movie_year, movie_score FROM changes WHERE withdrawn IS NOT TRUE
)
SELECT partition_id, msg_offset, user_id, movie_id, catalog_no, movie_name, movie_year, movie_score
FROM kept_topic_events JOIN catalogs USING (movie_id)
WHERE catalog_no = if(arrived_at < TIMESTAMP '2024-04-01', 1, 2)
