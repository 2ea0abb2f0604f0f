-- uses: kept_topic_events
SELECT movie_id, event_type, count(*) FILTER (is_kept) AS n_kept, count(*) FILTER (NOT is_kept) AS n_expired,
       min(arrived_at) FILTER (is_kept) AS oldest_kept, avg(event_payload) AS avg_payload
FROM (
    SELECT *, arrived_at::DATE > (SELECT max(arrived_at)::DATE - 10 FROM topic_messages) AS is_kept
    FROM kept_topic_events
)
GROUP BY movie_id, event_type
