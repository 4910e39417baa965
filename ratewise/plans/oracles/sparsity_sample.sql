WITH u AS (SELECT user_id FROM (SELECT DISTINCT user_id FROM ratings)
  ORDER BY md5('1:users:' || CAST(user_id AS VARCHAR)), user_id LIMIT 50),
theirs AS (SELECT * FROM ratings WHERE user_id IN (SELECT user_id FROM u)),
mv AS (SELECT movie_id FROM (SELECT DISTINCT movie_id FROM theirs)
       ORDER BY md5('1:movies:' || CAST(movie_id AS VARCHAR)), movie_id LIMIT 50)
SELECT u.user_id, mv.movie_id,
       CASE WHEN EXISTS (SELECT 1 FROM theirs t WHERE t.user_id = u.user_id AND t.movie_id = mv.movie_id)
            THEN 1 END AS present
FROM u CROSS JOIN mv
