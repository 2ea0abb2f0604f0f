-- uses: valid_events
SELECT user_id, movie_id,
       count(*) FILTER (event_type = 'watch') AS n_watches,
       count(*) FILTER (event_type = 'rate') AS n_ratings,
       max(event_payload) FILTER (event_type = 'watch') AS furthest_percent,
       first(event_payload ORDER BY event_time DESC, event_payload DESC) FILTER (event_type = 'rate') AS latest_rating,
       max(event_time) AS last_time
FROM valid_events
WHERE event_time IS NOT NULL
GROUP BY ALL
