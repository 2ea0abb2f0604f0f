-- uses: kept_topic_events
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, movie_id))::INT AS place,
       movie_id, movie_name, count(*) AS n_watches
FROM (
    SELECT movie_id, movie_name,
           time_bucket(INTERVAL 6 HOURS, event_time) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM kept_topic_events JOIN movies USING (movie_id)
    WHERE event_type = 'watch' AND event_time IS NOT NULL
)
GROUP BY window_start, movie_id, movie_name
QUALIFY place <= 10
