-- uses: history
SELECT *, count(event_payload) OVER of_user AS user_events, avg(event_payload::DOUBLE) OVER of_user AS user_mean,
       count(event_payload) OVER of_movie AS movie_events, avg(event_payload::DOUBLE) OVER of_movie AS movie_mean
FROM history
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND event_time IS NOT NULL AND event_type IN ('watch', 'rate')
WINDOW of_user AS (PARTITION BY user_id, event_type ORDER BY event_time RANGE UNBOUNDED PRECEDING EXCLUDE GROUP),
       of_movie AS (PARTITION BY movie_id, event_type ORDER BY event_time RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
