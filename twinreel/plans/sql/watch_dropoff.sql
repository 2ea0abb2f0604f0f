-- uses: valid_events
SELECT movie_id, percent_mark, count(*) FILTER (progress >= percent_mark) AS n_reached,
       n_reached / count(*) AS reached_share
FROM (
    SELECT movie_id, max(event_payload) AS progress, unnest(range(10, 101, 10))::INT AS percent_mark
    FROM valid_events
    WHERE event_type = 'watch'
    GROUP BY user_id, movie_id
)
GROUP BY movie_id, percent_mark
