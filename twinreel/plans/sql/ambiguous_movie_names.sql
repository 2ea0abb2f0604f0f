SELECT movie_id, movie_name, movie_year, min(movie_id) OVER alike AS group_id, count(*) OVER alike AS group_size,
       (SELECT count(user_id) FROM interactions i WHERE i.movie_id = m.movie_id) AS n_events
FROM movies m
WHERE trim(movie_name, ' ') <> ''
WINDOW alike AS (PARTITION BY regexp_replace(lower(trim(movie_name, ' ')), ' +', ' ', 'g'), movie_year)
QUALIFY group_size > 1
