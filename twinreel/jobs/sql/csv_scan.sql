-- uses: csv_events
SELECT file_id, user_id, movie_id, event_type, event_payload, event_time FROM csv_events
