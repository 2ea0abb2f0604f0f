-- Watch events with both ids, whatever their payload and time.
SELECT * FROM interactions WHERE event_type = 'watch' AND user_id IS NOT NULL AND movie_id IS NOT NULL
