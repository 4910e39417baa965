SELECT DISTINCT user_id FROM ratings
