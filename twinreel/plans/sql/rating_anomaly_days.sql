-- uses: valid_events
SELECT movie_id, event_date, n_ratings, total / n_ratings AS day_mean,
       other_ratings, other_total / other_ratings AS other_mean
FROM (
    SELECT movie_id, event_time::DATE AS event_date, count(*) AS n_ratings, sum(event_payload) AS total,
           (sum(count(*)) OVER same_movie - count(*))::BIGINT AS other_ratings,
           sum(sum(event_payload)) OVER same_movie - sum(event_payload) AS other_total
    FROM valid_events
    WHERE event_type = 'rate' AND event_time IS NOT NULL
    GROUP BY movie_id, event_date
    WINDOW same_movie AS (PARTITION BY movie_id)
)
WHERE n_ratings >= 5 AND other_ratings >= 20
  AND abs(total * other_ratings - other_total * n_ratings) >= 2 * n_ratings * other_ratings
