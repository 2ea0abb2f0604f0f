-- uses: history, topic_events
SELECT movie_id, event_type, movie_name, count(*) FILTER (NOT is_streamed) AS batch_events,
       count(*) FILTER (is_streamed) AS stream_events, avg(payload) AS avg_payload
FROM (
    SELECT user_id, movie_id, event_type, event_payload::DOUBLE AS payload, false AS is_streamed
    FROM history WHERE event_time < TIMESTAMP '2024-04-01'
    UNION ALL
    SELECT user_id, movie_id, event_type, event_payload, true
    FROM topic_events WHERE event_time >= TIMESTAMP '2024-04-01'
) JOIN movies USING (movie_id)
WHERE user_id IS NOT NULL AND event_type IN ('watch', 'rate') AND payload IS NOT NULL
GROUP BY ALL
