-- uses: kept_topic_events
SELECT *, max(event_time) OVER earlier_weeks - INTERVAL 20 SECONDS AS watermark_time
FROM kept_topic_events
WINDOW earlier_weeks AS (
    ORDER BY date_trunc('week', arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY event_time <= watermark_time
