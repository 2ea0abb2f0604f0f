-- The earliest of the CSV events that differ only in time.
-- uses: csv_events
SELECT user_id, movie_id, event_type, event_payload, min(event_time) AS event_time FROM csv_events GROUP BY ALL
