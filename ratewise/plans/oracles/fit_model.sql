WITH obs AS (
  SELECT r.user_id, r.movie_id, r.rating, r.rated_at, m.title, m.genres,
         TRY_CAST(NULLIF(regexp_extract(m.title, '[(]([0-9]{4})[)]', 1), '') AS INTEGER) AS release_year
  FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id
),
d AS (SELECT user_id, movie_id, rating, genres, release_year FROM obs WHERE rating IS NOT NULL),
mu AS (SELECT avg(rating) AS mu FROM d),
bm AS (SELECT d.movie_id, count(*) AS n, sum(d.rating - mu.mu) / (count(*) + 5) AS effect
       FROM d, mu GROUP BY d.movie_id),
bu AS (SELECT d.user_id, count(*) AS n, sum(d.rating - mu.mu - bm.effect) / (count(*) + 5) AS effect
       FROM d JOIN bm USING (movie_id), mu GROUP BY d.user_id),
bg AS (SELECT d.genres, count(*) AS n,
              sum(d.rating - mu.mu - bm.effect - bu.effect) / (count(*) + 5) AS effect
       FROM d JOIN bm USING (movie_id) JOIN bu USING (user_id), mu GROUP BY d.genres),
by_ AS (SELECT d.release_year, count(*) AS n,
               sum(d.rating - mu.mu - bm.effect - bu.effect - bg.effect) / (count(*) + 5) AS effect
        FROM d JOIN bm USING (movie_id) JOIN bu USING (user_id)
        JOIN bg ON d.genres IS NOT DISTINCT FROM bg.genres, mu GROUP BY d.release_year)
SELECT 'movie' AS stage, movie_id, CAST(NULL AS BIGINT) AS user_id, CAST(NULL AS VARCHAR) AS genres,
       CAST(NULL AS INTEGER) AS release_year, n, effect, (SELECT mu FROM mu) AS mu FROM bm
UNION ALL
SELECT 'user', NULL, user_id, NULL, NULL, n, effect, (SELECT mu FROM mu) FROM bu
UNION ALL
SELECT 'genres', NULL, NULL, genres, NULL, n, effect, (SELECT mu FROM mu) FROM bg
UNION ALL
SELECT 'year', NULL, NULL, NULL, release_year, n, effect, (SELECT mu FROM mu) FROM by_
