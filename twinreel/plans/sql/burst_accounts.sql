-- uses: activity
SELECT user_id, in_span AS peak_events, event_time AS peak_start, count(*) OVER (PARTITION BY user_id) AS n_events
FROM (
    SELECT user_id, event_time, count(*) OVER span AS in_span
    FROM activity
    WINDOW span AS (PARTITION BY user_id ORDER BY epoch_us(event_time) RANGE BETWEEN 0 PRECEDING AND 59999999 FOLLOWING)
)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY in_span DESC, event_time) = 1 AND in_span >= 20
