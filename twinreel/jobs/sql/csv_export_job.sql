-- uses: history
SELECT user_id, movie_id, nullif(regexp_replace(event_type, '[\r\n]', ' ', 'g'), '') AS event_type, event_payload,
       date_trunc('second', event_time) AS event_time
FROM history
