-- The event history, with null in place of payloads that aren't finite.
SELECT user_id, movie_id, event_type,
       CASE WHEN isfinite(event_payload) THEN event_payload END AS event_payload, event_time
FROM interactions
