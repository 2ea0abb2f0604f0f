-- uses: watches
WITH pairs AS (
    SELECT user_id, movie_id, min(event_time) < TIMESTAMP '2024-03-18' AS is_early
    FROM watches JOIN movies USING (movie_id)
    WHERE event_time IS NOT NULL
    GROUP BY ALL
), chart AS (
    SELECT movie_id, row_number() OVER (ORDER BY count(*) DESC, movie_id) AS chart_place
    FROM pairs WHERE is_early GROUP BY movie_id
), users AS (
    SELECT user_id, count(*) FILTER (is_early) AS n_early, count(*) FILTER (NOT is_early) AS n_later
    FROM pairs GROUP BY user_id HAVING n_early > 0 AND n_later > 0
), hits AS (
    SELECT u.user_id, row_number() OVER (PARTITION BY u.user_id ORDER BY chart_place) AS place
    FROM users u JOIN chart c ON chart_place <= n_early + 10
    LEFT JOIN pairs p ON p.user_id = u.user_id AND p.movie_id = c.movie_id
    WHERE is_early IS NOT TRUE
    QUALIFY place <= 10 AND is_early IS FALSE
)
SELECT user_id, n_later, count(place)::INT AS n_hits, count(place) / n_later AS recall,
       coalesce(sum(1 / log2(place + 1)), 0) / list_sum([1 / log2(n + 2) FOR n IN range(least(10, n_later))]) AS ndcg
FROM users LEFT JOIN hits USING (user_id)
GROUP BY user_id, n_later
