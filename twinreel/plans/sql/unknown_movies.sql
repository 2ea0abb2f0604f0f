SELECT movie_id, count(*) AS n_events, count(DISTINCT user_id) AS n_users,
       min(event_time) AS first_seen, max(event_time) AS last_seen,
       EXISTS (SELECT 1 FROM movie_feed f WHERE f.movie_id = i.movie_id) AS in_feed
FROM interactions i ANTI JOIN movies USING (movie_id)
WHERE movie_id IS NOT NULL
GROUP BY movie_id
