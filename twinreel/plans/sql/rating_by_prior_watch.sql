-- uses: valid_events
WITH progress AS (
    SELECT user_id, movie_id, event_time, max(event_payload)::DOUBLE AS reached
    FROM valid_events
    WHERE event_type = 'watch' AND event_time IS NOT NULL
    GROUP BY ALL
)
SELECT r.movie_id, coalesce(10 * ceil(reached / 10), 0)::INT AS percent_band,
       count(*) AS n_ratings, avg(event_payload) AS avg_rating
FROM (SELECT * FROM valid_events WHERE event_type = 'rate' AND event_time IS NOT NULL) r
ASOF LEFT JOIN progress w ON w.user_id = r.user_id AND w.movie_id = r.movie_id AND r.event_time >= w.event_time
GROUP BY ALL
