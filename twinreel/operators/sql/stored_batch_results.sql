-- The rows that the three batch tables take.
-- uses: batch_results
SELECT * REPLACE (TRY_CAST(round_even(payload, 0) AS INT) AS payload)
FROM batch_results r
WHERE coalesce(length(event_type), 0) <= 6
  AND coalesce(round_even(r.payload, 0), 0) BETWEEN -2147483648 AND 2147483647
