WITH rated AS (SELECT user_id, movie_id, rating, rated_at FROM ratings WHERE rating IS NOT NULL),
keyed AS (
  SELECT user_id, movie_id, rating, rated_at,
         concat_ws(':', CAST(user_id AS VARCHAR), CAST(movie_id AS VARCHAR),
                   coalesce(CAST(rating AS VARCHAR), ''), coalesce(CAST(rated_at AS VARCHAR), ''),
                   CAST(row_number() OVER (PARTITION BY user_id, movie_id, rating, rated_at) AS VARCHAR)) AS rating_id
  FROM rated
),
hq AS (SELECT list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) AS cuts FROM keyed),
hs AS (SELECT k.*, len(list_filter(hq.cuts[2:len(hq.cuts) - 1], lambda c: k.rating > c)) AS stratum,
              md5('1:holdout:0:' || k.rating_id) AS h FROM keyed k, hq),
hr AS (SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY h, rating_id) AS rn,
              count(*) OVER (PARTITION BY stratum) AS n FROM hs),
hd AS (SELECT user_id, movie_id, rating, rated_at, rating_id,
              rn <= CAST(ceil(CAST(0.1 AS DECIMAL(10, 6)) * n) AS BIGINT) AS drawn FROM hr),
split AS (
  SELECT hd.*,
         CASE WHEN drawn
               AND user_id IN (SELECT user_id FROM hd WHERE NOT drawn)
               AND movie_id IN (SELECT movie_id FROM hd WHERE NOT drawn)
              THEN 'validation' ELSE 'train' END AS role
  FROM hd
),
d AS (SELECT s.user_id, s.movie_id, s.rating, m.genres, TRY_CAST(NULLIF(regexp_extract(m.title, '[(]([0-9]{4})[)]', 1), '') AS INTEGER) AS release_year
      FROM split s LEFT JOIN movies m ON s.movie_id = m.movie_id WHERE s.role = 'train'),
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
val AS (
  SELECT s.user_id, s.movie_id, s.rating, mu.mu, bm.effect AS b_movie, bu.effect AS b_user,
         bg.effect AS b_genres, by_.effect AS b_year
  FROM split s CROSS JOIN mu
  LEFT JOIN movies m ON m.movie_id = s.movie_id
  LEFT JOIN bm ON bm.movie_id = s.movie_id
  LEFT JOIN bu ON bu.user_id = s.user_id
  LEFT JOIN bg ON bg.genres IS NOT DISTINCT FROM m.genres
  LEFT JOIN by_ ON by_.release_year IS NOT DISTINCT FROM TRY_CAST(NULLIF(regexp_extract(m.title, '[(]([0-9]{4})[)]', 1), '') AS INTEGER)
  WHERE s.role = 'validation'
)
SELECT 0 AS step, 'mean' AS model_name, CASE WHEN count(mu - rating) = count(*) THEN sqrt(avg((mu - rating) * (mu - rating))) END AS rmse FROM val
UNION ALL SELECT 1, '+movie', CASE WHEN count(mu + b_movie - rating) = count(*) THEN sqrt(avg((mu + b_movie - rating) * (mu + b_movie - rating))) END FROM val
UNION ALL SELECT 2, '+user', CASE WHEN count(mu + b_movie + b_user - rating) = count(*) THEN sqrt(avg((mu + b_movie + b_user - rating) * (mu + b_movie + b_user - rating))) END FROM val
UNION ALL SELECT 3, '+genres', CASE WHEN count(mu + b_movie + b_user + b_genres - rating) = count(*) THEN sqrt(avg((mu + b_movie + b_user + b_genres - rating) * (mu + b_movie + b_user + b_genres - rating))) END FROM val
UNION ALL SELECT 4, '+year', CASE WHEN count(mu + b_movie + b_user + b_genres + b_year - rating) = count(*) THEN sqrt(avg((mu + b_movie + b_user + b_genres + b_year - rating) * (mu + b_movie + b_user + b_genres + b_year - rating))) END FROM val
