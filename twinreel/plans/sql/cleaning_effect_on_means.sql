-- uses: cleaned_history
WITH with_repeats AS (
    SELECT movie_id, event_type, count(*) AS n_events,
           avg(event_payload) FILTER (NOT was_filled) AS raw_mean, avg(event_payload) AS filled_mean
    FROM cleaned_history
    WHERE event_type IN ('watch', 'rate')
    GROUP BY ALL
), reduced AS (
    SELECT *, round(10 * sum(payload) OVER same_type / count(payload) OVER same_type) / 10 AS fill_value
    FROM (SELECT DISTINCT user_id, movie_id, event_type, event_payload::DOUBLE AS payload FROM history)
    WINDOW same_type AS (PARTITION BY event_type)
)
SELECT movie_id, event_type, n_events, count(*) AS n_distinct, raw_mean, filled_mean,
       avg(coalesce(payload, fill_value)) AS dedup_mean
FROM with_repeats JOIN reduced USING (movie_id, event_type)
WHERE user_id IS NOT NULL
GROUP BY ALL
