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
        JOIN bg ON d.genres IS NOT DISTINCT FROM bg.genres, mu GROUP BY d.release_year),
h_movie AS (
  WITH 
v AS (SELECT effect AS x FROM bm),
r AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS cnt FROM v),
w AS (SELECT (hi - lo) / 9 AS w, lo, hi FROM r),
b AS (
  SELECT CASE WHEN w.w = 0 THEN 0 ELSE CAST(ceil(round(v.x / w.w, 9) - 0.5) AS BIGINT) END AS bin,
         count(*) AS n
  FROM v, w GROUP BY 1
)
SELECT b.bin,
       CASE WHEN w.w = 0 THEN w.lo ELSE (b.bin - 0.5) * w.w END AS lower,
       CASE WHEN w.w = 0 THEN w.lo ELSE (b.bin + 0.5) * w.w END AS upper,
       b.n
FROM b, w
),h_user AS (
  WITH 
v AS (SELECT effect AS x FROM bu),
r AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS cnt FROM v),
w AS (SELECT (hi - lo) / 9 AS w, lo, hi FROM r),
b AS (
  SELECT CASE WHEN w.w = 0 THEN 0 ELSE CAST(ceil(round(v.x / w.w, 9) - 0.5) AS BIGINT) END AS bin,
         count(*) AS n
  FROM v, w GROUP BY 1
)
SELECT b.bin,
       CASE WHEN w.w = 0 THEN w.lo ELSE (b.bin - 0.5) * w.w END AS lower,
       CASE WHEN w.w = 0 THEN w.lo ELSE (b.bin + 0.5) * w.w END AS upper,
       b.n
FROM b, w
),h_genres AS (
  WITH 
v AS (SELECT effect AS x FROM bg),
r AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS cnt FROM v),
w AS (SELECT (hi - lo) / 99 AS w, lo, hi FROM r),
b AS (
  SELECT CASE WHEN w.w = 0 THEN 0 ELSE CAST(ceil(round(v.x / w.w, 9) - 0.5) AS BIGINT) END AS bin,
         count(*) AS n
  FROM v, w GROUP BY 1
)
SELECT b.bin,
       CASE WHEN w.w = 0 THEN w.lo ELSE (b.bin - 0.5) * w.w END AS lower,
       CASE WHEN w.w = 0 THEN w.lo ELSE (b.bin + 0.5) * w.w END AS upper,
       b.n
FROM b, w
),h_year AS (
  WITH 
v AS (SELECT effect AS x FROM by_),
r AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS cnt FROM v),
w AS (SELECT (hi - lo) / 99 AS w, lo, hi FROM r),
b AS (
  SELECT CASE WHEN w.w = 0 THEN 0 ELSE CAST(ceil(round(v.x / w.w, 9) - 0.5) AS BIGINT) END AS bin,
         count(*) AS n
  FROM v, w GROUP BY 1
)
SELECT b.bin,
       CASE WHEN w.w = 0 THEN w.lo ELSE (b.bin - 0.5) * w.w END AS lower,
       CASE WHEN w.w = 0 THEN w.lo ELSE (b.bin + 0.5) * w.w END AS upper,
       b.n
FROM b, w
)
SELECT 'movie' AS stage, * FROM h_movie UNION ALL SELECT 'user', * FROM h_user
UNION ALL SELECT 'genres', * FROM h_genres UNION ALL SELECT 'year', * FROM h_year
