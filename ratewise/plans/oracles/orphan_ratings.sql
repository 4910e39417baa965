SELECT r.user_id, r.movie_id, r.rating, r.rated_at FROM ratings r
WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = r.movie_id)
