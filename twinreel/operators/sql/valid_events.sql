-- Watches and ratings with both ids and a payload in range.
SELECT * FROM interactions
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
  AND event_payload BETWEEN 1 AND CASE event_type WHEN 'watch' THEN 100 WHEN 'rate' THEN 10 END
