-- Each user and watched movie, once.
-- uses: watches
SELECT DISTINCT user_id, movie_id FROM watches
