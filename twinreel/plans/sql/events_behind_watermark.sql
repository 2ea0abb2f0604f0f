-- uses: kept_topic_events
SELECT * EXCLUDE (arrived_at), max(event_time) OVER earlier_triggers - INTERVAL 20 SECONDS AS watermark
FROM kept_topic_events
WINDOW earlier_triggers AS (
    ORDER BY floor(epoch(arrived_at) / 10)::BIGINT RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY event_time <= watermark
