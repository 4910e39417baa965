SELECT avg(rating) AS mean_rating, count(rating) AS n FROM ratings
