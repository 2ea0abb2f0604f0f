-- uses: cleaned_history
SELECT movie_id, event_type, movie_name, movie_year, movie_score,
       count(*) AS n_events, avg(event_payload) AS avg_payload
FROM cleaned_history JOIN movies USING (movie_id)
GROUP BY ALL
