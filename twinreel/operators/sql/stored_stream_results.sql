-- The rows that the three stream tables take.
-- uses: stream_results
SELECT * REPLACE (round_even(payload, 0)::INT AS payload) FROM stream_results WHERE coalesce(length(event_type), 0) <= 6
