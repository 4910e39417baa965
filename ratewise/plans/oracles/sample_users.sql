SELECT user_id FROM (SELECT DISTINCT user_id FROM ratings)
  ORDER BY md5('1:users:' || CAST(user_id AS VARCHAR)), user_id LIMIT 50
