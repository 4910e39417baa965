SELECT count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies, count(*) AS ratings,
       count(*) / count(DISTINCT user_id) AS ratings_per_user
FROM ratings
