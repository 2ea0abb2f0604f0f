-- uses: valid_events
WITH favourites AS (
    SELECT user_id, lower(trim(movie_language, ' ')) AS top_language
    FROM valid_events JOIN movies USING (movie_id)
    WHERE event_type = 'watch' AND top_language <> ''
    GROUP BY user_id, top_language
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(DISTINCT movie_id) DESC, top_language) = 1
)
SELECT user_id, count(DISTINCT movie_id) FILTER (event_type = 'watch') AS n_movies,
       avg(event_payload) FILTER (event_type = 'watch') AS avg_percent,
       avg(event_payload) FILTER (event_type = 'rate') AS avg_rating,
       count(DISTINCT event_time::DATE) AS active_days, top_language
FROM valid_events LEFT JOIN favourites USING (user_id)
GROUP BY ALL
