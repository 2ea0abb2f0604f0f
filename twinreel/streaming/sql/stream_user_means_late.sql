-- uses: kept_topic_events
SELECT user_id, event_type, event_time, count(*) AS n_events, avg(event_payload) AS avg_payload
FROM (
    SELECT * FROM kept_topic_events
    WINDOW earlier_weeks AS (
        ORDER BY date_trunc('week', arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
    QUALIFY coalesce(event_time > max(event_time) OVER earlier_weeks - INTERVAL 20 SECONDS, true)
        AND event_time <= max(event_time) OVER () - INTERVAL 20 SECONDS
)
GROUP BY ALL
