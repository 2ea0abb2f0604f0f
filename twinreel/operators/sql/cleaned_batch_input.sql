-- The events of batch_input that have both ids, with their filled payloads in tenths, in which sums are exact.
SELECT user_id, movie_id, event_type, event_time,
       CASE WHEN event_type IN ('watch', 'rate')
            THEN coalesce(10 * event_payload::DOUBLE,
                          round(sum(10 * event_payload::DOUBLE) OVER same_type / count(event_payload) OVER same_type))
       END AS tenths
FROM batch_input
WINDOW same_type AS (PARTITION BY event_type)
QUALIFY user_id IS NOT NULL AND movie_id IS NOT NULL
