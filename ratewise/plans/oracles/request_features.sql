WITH known AS (SELECT * FROM ratings WHERE rating IS NOT NULL AND rated_at IS NOT NULL),
by_user AS (SELECT q.request_id, count(*) AS n, avg(r.rating) AS mean
            FROM rating_requests q JOIN known r ON r.user_id = q.user_id AND r.rated_at * 1000000 < epoch_us(q.requested_at)
            GROUP BY ALL),
by_movie AS (SELECT q.request_id, count(*) AS n, avg(r.rating) AS mean
             FROM rating_requests q JOIN known r ON r.movie_id = q.movie_id AND r.rated_at * 1000000 < epoch_us(q.requested_at)
             GROUP BY ALL)
SELECT q.request_id, q.user_id, q.movie_id, q.requested_at, coalesce(u.n, 0) AS user_n, u.mean AS user_mean,
       coalesce(m.n, 0) AS movie_n, m.mean AS movie_mean
FROM rating_requests q LEFT JOIN by_user u USING (request_id) LEFT JOIN by_movie m USING (request_id)
