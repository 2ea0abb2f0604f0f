WITH states AS (
    SELECT movie_id, movie_name, movie_year, movie_score, movie_language, withdrawn IS TRUE AS withdrawn,
           changed_at AS valid_from
    FROM movie_feed
    WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id, changed_at ORDER BY change_id DESC) = 1
    UNION ALL
    SELECT movie_id, movie_name, movie_year, movie_score, movie_language, false, NULL FROM movies
), changed AS (
    SELECT * FROM states
    QUALIFY (movie_name, movie_year, movie_score, movie_language, withdrawn) IS DISTINCT FROM
            lag((movie_name, movie_year, movie_score, movie_language, withdrawn))
                OVER (PARTITION BY movie_id ORDER BY valid_from NULLS FIRST)
)
SELECT movie_id, (row_number() OVER in_order)::INT AS version_no, movie_name, movie_year, movie_score, movie_language,
       withdrawn, valid_from, lead(valid_from) OVER in_order AS valid_to
FROM changed
WINDOW in_order AS (PARTITION BY movie_id ORDER BY valid_from NULLS FIRST)
