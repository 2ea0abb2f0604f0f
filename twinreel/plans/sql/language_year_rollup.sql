-- uses: history
SELECT CASE grouping(language, movie_year) WHEN 0 THEN 'language_year' WHEN 1 THEN 'language' ELSE 'total' END AS grain,
       event_type, language AS movie_language, movie_year, count(*) AS n_events, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies, avg(event_payload) AS avg_payload
FROM history JOIN (SELECT *, nullif(lower(trim(movie_language, ' ')), '') AS language FROM movies) USING (movie_id)
WHERE user_id IS NOT NULL AND event_type IN ('watch', 'rate')
GROUP BY event_type, ROLLUP (language, movie_year)
