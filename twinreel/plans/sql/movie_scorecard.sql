-- uses: valid_events
SELECT movie_id, movie_name, movie_score,
       count(DISTINCT user_id) FILTER (event_type = 'watch') AS n_viewers,
       count(DISTINCT user_id) FILTER (event_type = 'watch' AND event_payload >= 90) / nullif(n_viewers, 0)
           AS finish_share,
       count(*) FILTER (event_type = 'rate') AS n_ratings,
       avg(event_payload) FILTER (event_type = 'rate') AS avg_rating,
       median(event_payload::DOUBLE) FILTER (event_type = 'rate') AS median_rating
FROM movies LEFT JOIN valid_events USING (movie_id)
GROUP BY movie_id, movie_name, movie_score
