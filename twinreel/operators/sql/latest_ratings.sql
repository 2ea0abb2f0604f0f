-- Each user's latest rating of each movie.
-- uses: valid_events
SELECT user_id, movie_id, event_payload::DOUBLE AS rating, event_time
FROM valid_events
WHERE event_type = 'rate' AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY event_time DESC, event_payload DESC) = 1
