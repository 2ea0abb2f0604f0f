-- uses: kept_topic_events
SELECT date_trunc('hour', event_time) AS window_start, movie_id, event_type, movie_name, movie_year, movie_score,
       count(*) AS n_events, avg(event_payload) AS avg_payload
FROM kept_topic_events JOIN movies USING (movie_id)
WHERE window_start + INTERVAL 1 HOUR <= (SELECT max(event_time) FROM kept_topic_events) - INTERVAL 20 SECONDS
GROUP BY ALL
