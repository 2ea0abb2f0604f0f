-- uses: kept_topic_events, valid_events
WITH baselines AS (
    SELECT movie_id, count(*) AS n, sum(event_payload) AS total
    FROM valid_events
    WHERE event_type = 'rate' AND event_time < TIMESTAMP '2024-03-25'
    GROUP BY movie_id
), days AS (
    SELECT movie_id, event_time::DATE AS event_date, count(*) AS n, sum(event_payload) AS total,
           max(max(event_time)) OVER () AS newest
    FROM kept_topic_events
    WHERE event_type = 'rate' AND event_payload BETWEEN 1 AND 10 AND event_time IS NOT NULL
    GROUP BY movie_id, event_date
)
SELECT movie_id, event_date, d.n AS n_ratings, d.total / d.n AS day_mean, b.total / b.n AS baseline_mean
FROM days d JOIN baselines b USING (movie_id)
WHERE event_date + INTERVAL 1 DAY <= newest - INTERVAL 20 SECONDS AND d.n >= 5 AND b.n >= 20
  AND abs(d.total * b.n - b.total * d.n) >= 2 * d.n * b.n
