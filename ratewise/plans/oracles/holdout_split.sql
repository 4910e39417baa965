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
)
SELECT user_id, movie_id, rating, rated_at, drawn, role FROM split
