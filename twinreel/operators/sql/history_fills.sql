-- The value that fills a missing payload of each known type.
-- uses: history
SELECT event_type, round(10 * sum(event_payload::DOUBLE) / count(event_payload)) / 10 AS fill_value
FROM history
WHERE event_type IN ('watch', 'rate')
GROUP BY event_type
