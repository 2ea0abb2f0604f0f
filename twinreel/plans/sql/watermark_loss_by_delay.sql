-- uses: kept_topic_events
WITH lags AS (
    SELECT date_diff('second', event_time, max(event_time) OVER earlier) AS behind
    FROM kept_topic_events
    WHERE event_time IS NOT NULL
    WINDOW earlier AS (ORDER BY arrived_at, partition_id, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *, n_late / nullif(n_events, 0) AS late_share
FROM (
    SELECT delay_seconds, (SELECT count(*) FROM lags) AS n_events,
           (SELECT count(*) FROM lags WHERE behind >= delay_seconds) AS n_late
    FROM unnest([5, 20, 60, 600, 3600, 86400]) AS t(delay_seconds)
)
