-- uses: history
WITH remaining AS (
    SELECT * FROM history ANTI JOIN erasure_requests USING (user_id)
), filled AS (
    SELECT user_id, movie_id, event_type,
           CASE WHEN event_type IN ('watch', 'rate')
                THEN coalesce(event_payload::DOUBLE, round(10 * avg(event_payload::DOUBLE) OVER same_type) / 10)
           END AS payload
    FROM remaining
    WINDOW same_type AS (PARTITION BY event_type)
    QUALIFY user_id IS NOT NULL AND movie_id IS NOT NULL
)
SELECT 'type' AS grain, NULL::BIGINT AS id_value, event_type, count(*) AS n_events,
       avg(event_payload::DOUBLE) AS avg_payload
FROM remaining GROUP BY event_type
UNION ALL
SELECT 'user', user_id, event_type, count(*), avg(payload) FROM filled GROUP BY user_id, event_type
UNION ALL
SELECT 'movie', movie_id, event_type, count(*), avg(payload)
FROM filled SEMI JOIN movies USING (movie_id) GROUP BY movie_id, event_type
