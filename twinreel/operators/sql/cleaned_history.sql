-- The history with payloads filled and without the events that lack an id.
-- uses: history_fills
SELECT user_id, movie_id, h.event_type,
       CASE WHEN f.event_type IS NOT NULL THEN coalesce(event_payload::DOUBLE, fill_value) END AS event_payload,
       event_time, h.event_payload IS NULL AND fill_value IS NOT NULL AS was_filled
FROM history h LEFT JOIN history_fills f ON f.event_type = h.event_type
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
