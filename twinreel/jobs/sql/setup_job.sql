-- uses: deciding_changes
SELECT movie_id, movie_name, movie_year, movie_score, movie_language FROM deciding_changes WHERE withdrawn IS NOT TRUE
