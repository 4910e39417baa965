SELECT q.request_id, q.user_id, q.movie_id, q.requested_at FROM rating_requests q
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = q.user_id AND r.movie_id = q.movie_id)
