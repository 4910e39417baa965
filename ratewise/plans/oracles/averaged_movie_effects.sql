WITH rated AS (SELECT user_id, movie_id, rating, rated_at FROM ratings WHERE rating IS NOT NULL),
keyed AS (
  SELECT user_id, movie_id, rating, rated_at,
         concat_ws(':', CAST(user_id AS VARCHAR), CAST(movie_id AS VARCHAR),
                   coalesce(CAST(rating AS VARCHAR), ''), coalesce(CAST(rated_at AS VARCHAR), ''),
                   CAST(row_number() OVER (PARTITION BY user_id, movie_id, rating, rated_at) AS VARCHAR)) AS rating_id
  FROM rated
),
reps AS (SELECT unnest([1, 2, 3, 4, 5]) AS rep),
oq AS (SELECT list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) AS cuts FROM keyed),
os AS (SELECT k.*, r.rep, len(list_filter(oq.cuts[2:len(oq.cuts) - 1], lambda c: k.rating > c)) AS stratum,
              md5('1:outer:' || CAST(r.rep AS VARCHAR) || ':' || k.rating_id) AS h
       FROM keyed k CROSS JOIN reps r CROSS JOIN oq),
orr AS (SELECT *, row_number() OVER (PARTITION BY rep, stratum ORDER BY h, rating_id) AS rn,
               count(*) OVER (PARTITION BY rep, stratum) AS n FROM os),
om AS (SELECT user_id, movie_id, rating, rated_at, rating_id, rep,
              rn <= CAST(ceil(CAST(0.2 AS DECIMAL(10, 6)) * n) AS BIGINT) AS is_test FROM orr),
iq AS (SELECT rep, list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) AS cuts FROM om WHERE NOT is_test GROUP BY rep),
ins AS (SELECT o.*, len(list_filter(iq.cuts[2:len(iq.cuts) - 1], lambda c: o.rating > c)) AS stratum,
               md5('1:inner:' || CAST(o.rep AS VARCHAR) || ':' || o.rating_id) AS h
        FROM om o JOIN iq ON o.rep = iq.rep WHERE NOT o.is_test),
inr AS (SELECT *, row_number() OVER (PARTITION BY rep, stratum ORDER BY h, rating_id) AS rn,
               count(*) OVER (PARTITION BY rep, stratum) AS n FROM ins),
im AS (SELECT rep, rating_id, rn <= CAST(ceil(CAST(0.2 AS DECIMAL(10, 6)) * n) AS BIGINT) AS idrawn FROM inr),
p0 AS (SELECT o.*, coalesce(i.idrawn, false) AS idrawn FROM om o LEFT JOIN im i ON o.rep = i.rep AND o.rating_id = i.rating_id),
itr AS (SELECT DISTINCT rep, user_id, movie_id FROM p0 WHERE NOT is_test AND NOT idrawn),
itr_u AS (SELECT DISTINCT rep, user_id FROM itr),
itr_m AS (SELECT DISTINCT rep, movie_id FROM itr),
tr_u AS (SELECT DISTINCT rep, user_id FROM p0 WHERE NOT is_test),
tr_m AS (SELECT DISTINCT rep, movie_id FROM p0 WHERE NOT is_test),
parts AS (
  SELECT p0.user_id, p0.movie_id, p0.rating, p0.rated_at, p0.rating_id, p0.rep,
         CASE WHEN p0.is_test THEN 'test'
              WHEN p0.idrawn THEN CASE WHEN iu.user_id IS NOT NULL AND imv.movie_id IS NOT NULL
                                       THEN 'inner_test' ELSE 'dropped' END
              ELSE 'inner_train' END AS part,
         p0.is_test AND tu.user_id IS NOT NULL AND tm.movie_id IS NOT NULL AS scored
  FROM p0
  LEFT JOIN itr_u iu ON iu.rep = p0.rep AND iu.user_id = p0.user_id
  LEFT JOIN itr_m imv ON imv.rep = p0.rep AND imv.movie_id = p0.movie_id
  LEFT JOIN tr_u tu ON tu.rep = p0.rep AND tu.user_id = p0.user_id
  LEFT JOIN tr_m tm ON tm.rep = p0.rep AND tm.movie_id = p0.movie_id
),
mu AS (SELECT avg(m) AS mu FROM (SELECT rep, avg(rating) AS m FROM parts WHERE part <> 'test' GROUP BY rep)),
e_movie AS (SELECT p.rep, p.part, p.movie_id, p.rating, p.rating - (SELECT mu FROM mu) AS e FROM parts p),
r_movie AS (SELECT e.rep, e.movie_id, sum(e.e) / (count(*) + (5)) AS b
              FROM e_movie e WHERE e.part <> 'test' GROUP BY e.rep, e.movie_id),
a_movie AS (SELECT movie_id, avg(b) AS effect, CAST(count(*) AS INTEGER) AS reps FROM r_movie GROUP BY movie_id)
SELECT movie_id, effect, reps FROM a_movie
