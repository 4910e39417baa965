WITH rows_ AS (SELECT * FROM ratings WHERE rating IS NOT NULL AND rated_at IS NOT NULL),
cut AS (SELECT quantile_cont(CAST(rated_at AS DOUBLE), 0.9) AS cut FROM rows_),
d AS (
  SELECT r.user_id, r.movie_id, r.rating, m.genres,
         TRY_CAST(NULLIF(regexp_extract(m.title, '[(]([0-9]{4})[)]', 1), '') AS INTEGER) AS release_year
  FROM rows_ r LEFT JOIN movies m ON r.movie_id = m.movie_id, cut WHERE r.rated_at <= cut
),
test AS (SELECT DISTINCT user_id, movie_id FROM rows_, cut WHERE rated_at > cut),
mu AS (SELECT avg(rating) AS mu FROM d),
bm AS (SELECT d.movie_id, count(*) AS n, sum(d.rating - mu.mu) / (count(*) + 5) AS effect FROM d, mu GROUP BY d.movie_id),
bu AS (SELECT d.user_id, sum(d.rating - mu.mu - bm.effect) / (count(*) + 5) AS effect
       FROM d JOIN bm USING (movie_id), mu GROUP BY d.user_id),
bg AS (SELECT d.genres, sum(d.rating - mu.mu - bm.effect - bu.effect) / (count(*) + 5) AS effect
       FROM d JOIN bm USING (movie_id) JOIN bu USING (user_id), mu GROUP BY d.genres),
by_ AS (SELECT d.release_year, sum(d.rating - mu.mu - bm.effect - bu.effect - bg.effect) / (count(*) + 5) AS effect
        FROM d JOIN bm USING (movie_id) JOIN bu USING (user_id)
        JOIN bg ON d.genres IS NOT DISTINCT FROM bg.genres, mu GROUP BY d.release_year),
scores AS (
  SELECT m.movie_id, bm.n, bm.effect + bg.effect + by_.effect AS score
  FROM movies m JOIN bm USING (movie_id) JOIN bg ON m.genres IS NOT DISTINCT FROM bg.genres
  JOIN by_ ON TRY_CAST(NULLIF(regexp_extract(m.title, '[(]([0-9]{4})[)]', 1), '') AS INTEGER) IS NOT DISTINCT FROM by_.release_year
),
users AS (SELECT DISTINCT user_id FROM d SEMI JOIN test USING (user_id)),
candidates AS (
  SELECT u.user_id, s.* FROM users u, scores s
  WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.user_id = u.user_id AND d.movie_id = s.movie_id)
),
picks AS (
  SELECT 'model' AS ranking, user_id, movie_id FROM candidates
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id) <= 10
  UNION ALL
  SELECT 'popular', user_id, movie_id FROM candidates
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, movie_id) <= 10
)
SELECT p.ranking, (SELECT count(*) FROM users) AS users, count(*) AS recommended, count(t.user_id) AS hits
FROM picks p LEFT JOIN test t USING (user_id, movie_id) GROUP BY p.ranking
