-- Each movie's latest change among those that fit the catalog.
SELECT * FROM movie_feed
WHERE movie_id IS NOT NULL AND coalesce(length(movie_name), 0) <= 64 AND coalesce(length(movie_language), 0) <= 32
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY changed_at DESC, change_id DESC) = 1
