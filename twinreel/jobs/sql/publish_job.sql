-- uses: history
SELECT concat(user_id, ',', movie_id, ',', event_type, ',', TRY_CAST(round_even(event_payload::DOUBLE, 0) AS INT), ',',
              strftime(event_time, '%Y-%m-%d %H:%M:%S')) AS message
FROM history
WHERE event_type IS NULL OR NOT contains(event_type, ',')
