SELECT request_id, user_id, movie_id, requested_at FROM rating_requests
WHERE user_id IN (SELECT user_id FROM ratings) AND movie_id IN (SELECT movie_id FROM ratings)
