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
cat AS (SELECT m.movie_id, m.genres, TRY_CAST(NULLIF(regexp_extract(m.title, '[(]([0-9]{4})[)]', 1), '') AS INTEGER) AS release_year FROM movies m),
g_movie AS (SELECT CAST(i AS DOUBLE) * 0.25 AS penalty FROM range(0, 41) t(i)),
e_movie AS (SELECT p.rep, p.part, p.scored, p.movie_id, p.rating, p.rating - (SELECT mu FROM mu) AS e FROM parts p ),
f_movie AS (SELECT e.rep, g.penalty, e.movie_id, sum(e.e) / (count(*) + g.penalty) AS b
              FROM e_movie e CROSS JOIN g_movie g WHERE e.part = 'inner_train'
              GROUP BY e.rep, g.penalty, e.movie_id),
c_movie AS (
  SELECT e.rep, g.penalty,
         CASE WHEN count(f.b) = count(*) THEN sqrt(avg((e.e - f.b) * (e.e - f.b))) END AS rmse
  FROM e_movie e CROSS JOIN g_movie g
  LEFT JOIN f_movie f ON f.rep = e.rep AND f.penalty = g.penalty AND f.movie_id IS NOT DISTINCT FROM e.movie_id
  WHERE e.part = 'inner_test' GROUP BY e.rep, g.penalty
),
w_movie AS (SELECT rep, penalty FROM (
  SELECT rep, penalty, row_number() OVER (PARTITION BY rep ORDER BY round(rmse, 12), penalty) AS k
  FROM c_movie WHERE rmse IS NOT NULL) WHERE k = 1),
l_movie AS (SELECT avg(penalty) AS lam FROM w_movie),
r_movie AS (SELECT e.rep, e.movie_id, sum(e.e) / (count(*) + (SELECT lam FROM l_movie)) AS b
              FROM e_movie e WHERE e.part <> 'test' GROUP BY e.rep, e.movie_id),
a_movie AS (SELECT movie_id, avg(b) AS effect, CAST(count(*) AS INTEGER) AS reps FROM r_movie GROUP BY movie_id),
s_movie AS (
  SELECT avg(rmse) AS rmse FROM (
    SELECT e.rep, CASE WHEN count(r.b) = count(*) THEN sqrt(avg((e.e - r.b) * (e.e - r.b))) END AS rmse
    FROM e_movie e LEFT JOIN r_movie r ON r.rep = e.rep AND r.movie_id IS NOT DISTINCT FROM e.movie_id
    WHERE e.scored GROUP BY e.rep)),
g_user AS (SELECT CAST(i AS DOUBLE) * 0.25 AS penalty FROM range(0, 41) t(i)),
e_user AS (SELECT p.rep, p.part, p.scored, p.user_id, p.rating, p.rating - (SELECT mu FROM mu) - am.effect AS e FROM parts p JOIN a_movie am ON am.movie_id = p.movie_id),
f_user AS (SELECT e.rep, g.penalty, e.user_id, sum(e.e) / (count(*) + g.penalty) AS b
              FROM e_user e CROSS JOIN g_user g WHERE e.part = 'inner_train'
              GROUP BY e.rep, g.penalty, e.user_id),
c_user AS (
  SELECT e.rep, g.penalty,
         CASE WHEN count(f.b) = count(*) THEN sqrt(avg((e.e - f.b) * (e.e - f.b))) END AS rmse
  FROM e_user e CROSS JOIN g_user g
  LEFT JOIN f_user f ON f.rep = e.rep AND f.penalty = g.penalty AND f.user_id IS NOT DISTINCT FROM e.user_id
  WHERE e.part = 'inner_test' GROUP BY e.rep, g.penalty
),
w_user AS (SELECT rep, penalty FROM (
  SELECT rep, penalty, row_number() OVER (PARTITION BY rep ORDER BY round(rmse, 12), penalty) AS k
  FROM c_user WHERE rmse IS NOT NULL) WHERE k = 1),
l_user AS (SELECT avg(penalty) AS lam FROM w_user),
r_user AS (SELECT e.rep, e.user_id, sum(e.e) / (count(*) + (SELECT lam FROM l_user)) AS b
              FROM e_user e WHERE e.part <> 'test' GROUP BY e.rep, e.user_id),
a_user AS (SELECT user_id, avg(b) AS effect, CAST(count(*) AS INTEGER) AS reps FROM r_user GROUP BY user_id),
s_user AS (
  SELECT avg(rmse) AS rmse FROM (
    SELECT e.rep, CASE WHEN count(r.b) = count(*) THEN sqrt(avg((e.e - r.b) * (e.e - r.b))) END AS rmse
    FROM e_user e LEFT JOIN r_user r ON r.rep = e.rep AND r.user_id IS NOT DISTINCT FROM e.user_id
    WHERE e.scored GROUP BY e.rep)),
pg AS (SELECT p.*, cat.genres, cat.release_year FROM parts p LEFT JOIN cat ON cat.movie_id = p.movie_id),
g_genres AS (SELECT CAST(i AS DOUBLE) * 1 AS penalty FROM range(0, 11) t(i)),
e_genres AS (SELECT p.rep, p.part, p.scored, cat.genres, p.rating, p.rating - (SELECT mu FROM mu) - am.effect - au.effect AS e FROM parts p JOIN a_movie am ON am.movie_id = p.movie_id JOIN a_user au ON au.user_id = p.user_id LEFT JOIN cat ON cat.movie_id = p.movie_id),
f_genres AS (SELECT e.rep, g.penalty, e.genres, sum(e.e) / (count(*) + g.penalty) AS b
              FROM e_genres e CROSS JOIN g_genres g WHERE e.part = 'inner_train'
              GROUP BY e.rep, g.penalty, e.genres),
c_genres AS (
  SELECT e.rep, g.penalty,
         CASE WHEN count(f.b) = count(*) THEN sqrt(avg((e.e - f.b) * (e.e - f.b))) END AS rmse
  FROM e_genres e CROSS JOIN g_genres g
  LEFT JOIN f_genres f ON f.rep = e.rep AND f.penalty = g.penalty AND f.genres IS NOT DISTINCT FROM e.genres
  WHERE e.part = 'inner_test' GROUP BY e.rep, g.penalty
),
w_genres AS (SELECT rep, penalty FROM (
  SELECT rep, penalty, row_number() OVER (PARTITION BY rep ORDER BY round(rmse, 12), penalty) AS k
  FROM c_genres WHERE rmse IS NOT NULL) WHERE k = 1),
l_genres AS (SELECT avg(penalty) AS lam FROM w_genres),
r_genres AS (SELECT e.rep, e.genres, sum(e.e) / (count(*) + (SELECT lam FROM l_genres)) AS b
              FROM e_genres e WHERE e.part <> 'test' GROUP BY e.rep, e.genres),
a_genres AS (SELECT genres, avg(b) AS effect, CAST(count(*) AS INTEGER) AS reps FROM r_genres GROUP BY genres),
s_genres AS (
  SELECT avg(rmse) AS rmse FROM (
    SELECT e.rep, CASE WHEN count(r.b) = count(*) THEN sqrt(avg((e.e - r.b) * (e.e - r.b))) END AS rmse
    FROM e_genres e LEFT JOIN r_genres r ON r.rep = e.rep AND r.genres IS NOT DISTINCT FROM e.genres
    WHERE e.scored GROUP BY e.rep)),
g_year AS (SELECT CAST(i AS DOUBLE) * 1 AS penalty FROM range(0, 11) t(i)),
e_year AS (SELECT p.rep, p.part, p.scored, cat.release_year, p.rating, p.rating - (SELECT mu FROM mu) - am.effect - au.effect - ag.effect AS e FROM parts p JOIN a_movie am ON am.movie_id = p.movie_id JOIN a_user au ON au.user_id = p.user_id LEFT JOIN cat ON cat.movie_id = p.movie_id JOIN a_genres ag ON ag.genres IS NOT DISTINCT FROM cat.genres),
f_year AS (SELECT e.rep, g.penalty, e.release_year, sum(e.e) / (count(*) + g.penalty) AS b
              FROM e_year e CROSS JOIN g_year g WHERE e.part = 'inner_train'
              GROUP BY e.rep, g.penalty, e.release_year),
c_year AS (
  SELECT e.rep, g.penalty,
         CASE WHEN count(f.b) = count(*) THEN sqrt(avg((e.e - f.b) * (e.e - f.b))) END AS rmse
  FROM e_year e CROSS JOIN g_year g
  LEFT JOIN f_year f ON f.rep = e.rep AND f.penalty = g.penalty AND f.release_year IS NOT DISTINCT FROM e.release_year
  WHERE e.part = 'inner_test' GROUP BY e.rep, g.penalty
),
w_year AS (SELECT rep, penalty FROM (
  SELECT rep, penalty, row_number() OVER (PARTITION BY rep ORDER BY round(rmse, 12), penalty) AS k
  FROM c_year WHERE rmse IS NOT NULL) WHERE k = 1),
l_year AS (SELECT avg(penalty) AS lam FROM w_year),
r_year AS (SELECT e.rep, e.release_year, sum(e.e) / (count(*) + (SELECT lam FROM l_year)) AS b
              FROM e_year e WHERE e.part <> 'test' GROUP BY e.rep, e.release_year),
a_year AS (SELECT release_year, avg(b) AS effect, CAST(count(*) AS INTEGER) AS reps FROM r_year GROUP BY release_year),
s_year AS (
  SELECT avg(rmse) AS rmse FROM (
    SELECT e.rep, CASE WHEN count(r.b) = count(*) THEN sqrt(avg((e.e - r.b) * (e.e - r.b))) END AS rmse
    FROM e_year e LEFT JOIN r_year r ON r.rep = e.rep AND r.release_year IS NOT DISTINCT FROM e.release_year
    WHERE e.scored GROUP BY e.rep))
SELECT 'movie' AS stage, movie_id, CAST(NULL AS BIGINT) AS user_id, CAST(NULL AS VARCHAR) AS genres,
       CAST(NULL AS INTEGER) AS release_year, effect, reps FROM a_movie
UNION ALL SELECT 'user', NULL, user_id, NULL, NULL, effect, reps FROM a_user
UNION ALL SELECT 'genres', NULL, NULL, genres, NULL, effect, reps FROM a_genres
UNION ALL SELECT 'year', NULL, NULL, NULL, release_year, effect, reps FROM a_year
