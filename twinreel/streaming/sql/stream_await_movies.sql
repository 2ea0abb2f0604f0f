-- uses: kept_topic_events
WITH weeks AS (
    SELECT DISTINCT date_trunc('week', arrived_at)::DATE AS monday FROM topic_messages
), states AS (
    FROM movie_feed UNION ALL BY NAME FROM movies
), catalogs AS (
    SELECT * FROM weeks JOIN states ON coalesce(changed_at < monday + 7, true)
    QUALIFY withdrawn IS NOT TRUE
        AND row_number() OVER (PARTITION BY monday, movie_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
)
SELECT partition_id, msg_offset, user_id, e.movie_id, date_trunc('week', arrived_at)::DATE AS arrival_week,
       monday AS stored_week, movie_name, movie_year, movie_score
FROM kept_topic_events e LEFT JOIN catalogs c ON c.movie_id = e.movie_id AND monday + 7 > arrived_at
QUALIFY row_number() OVER (PARTITION BY partition_id, msg_offset ORDER BY monday) = 1
