SELECT user_id, movie_id, rating, rated_at FROM ratings
WHERE user_id IN (SELECT user_id FROM ratings GROUP BY user_id HAVING count(*) >= 100)
