-- uses: activity
WITH states AS (
    SELECT movie_id, movie_name, movie_year, movie_score, change_id, withdrawn, changed_at
    FROM movie_feed
    QUALIFY row_number() OVER (PARTITION BY movie_id, changed_at ORDER BY change_id DESC) = 1
    UNION ALL
    SELECT movie_id, movie_name, movie_year, movie_score, NULL, false, TIMESTAMP '-infinity' FROM movies
)
SELECT user_id, e.movie_id, event_type, event_time, movie_name, movie_year, movie_score, change_id
FROM activity e ASOF JOIN states s ON e.movie_id = s.movie_id AND e.event_time >= s.changed_at
WHERE withdrawn IS NOT TRUE
