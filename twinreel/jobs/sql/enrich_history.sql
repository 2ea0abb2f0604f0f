-- uses: history
SELECT user_id, movie_id, movie_name, movie_year, movie_score, event_type, event_payload, event_time,
       date_trunc('month', event_time)::DATE AS event_month
FROM history JOIN movies USING (movie_id)
WHERE user_id IS NOT NULL
