-- uses: history
SELECT event_time::DATE AS event_date, count(*) AS n_events,
       count(*) - count(user_id) AS no_user,
       count(*) - count(h.movie_id) AS no_movie,
       count(*) - count(event_payload) AS no_payload,
       count(*) FILTER (event_type IS NULL OR event_type NOT IN ('watch', 'rate')) AS other_type,
       count(*) FILTER ((event_type = 'watch' AND event_payload NOT BETWEEN 1 AND 100)
                     OR (event_type = 'rate' AND event_payload NOT BETWEEN 1 AND 10)) AS out_of_range,
       count(h.movie_id) - count(m.movie_id) AS unknown_movie,
       count(*) - count(DISTINCT (user_id, h.movie_id, event_type, event_payload, event_time)) AS n_repeats
FROM history h LEFT JOIN movies m ON m.movie_id = h.movie_id
GROUP BY ALL
