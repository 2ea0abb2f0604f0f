-- Events with a user and a time.
SELECT * FROM interactions WHERE user_id IS NOT NULL AND event_time IS NOT NULL
