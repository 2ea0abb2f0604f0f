-- uses: deciding_changes
SELECT movie_id, movie_name, movie_year, movie_score, movie_language, change_id
FROM deciding_changes
WHERE withdrawn IS NOT TRUE
UNION ALL
SELECT movie_id, movie_name, movie_year, movie_score, movie_language, NULL
FROM movies ANTI JOIN deciding_changes USING (movie_id)
