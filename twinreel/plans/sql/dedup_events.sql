-- uses: history
SELECT user_id, movie_id, event_type, event_payload, min(event_time) AS event_time, count(*) AS n_copies
FROM history
GROUP BY ALL
