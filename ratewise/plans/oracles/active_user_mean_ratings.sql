SELECT user_id, avg(rating) AS avg_rating, count(*) AS n
FROM ratings WHERE rating IS NOT NULL GROUP BY user_id HAVING count(*) >= 100
