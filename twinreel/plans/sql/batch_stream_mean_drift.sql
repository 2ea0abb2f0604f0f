-- uses: csv_events as batch_input, cleaned_batch_input, kept_topic_events
SELECT movie_id, event_type,
       count(*) FILTER (is_batch) AS batch_events, count(*) FILTER (NOT is_batch) AS stream_events,
       avg(payload) FILTER (is_batch) AS batch_mean, avg(payload) FILTER (NOT is_batch) AS stream_mean
FROM (
    SELECT movie_id, event_type, tenths / 10 AS payload, true AS is_batch FROM cleaned_batch_input
    UNION ALL
    SELECT movie_id, event_type, event_payload, false FROM kept_topic_events
)
WHERE event_type IN ('watch', 'rate')
GROUP BY ALL
