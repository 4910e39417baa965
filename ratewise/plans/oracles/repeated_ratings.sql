SELECT user_id, movie_id, rating, rated_at, count(*) AS copies
FROM ratings GROUP BY user_id, movie_id, rating, rated_at HAVING count(*) > 1
