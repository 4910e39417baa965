WITH d AS (
  SELECT r.user_id, r.movie_id, r.rating, m.genres,
         TRY_CAST(NULLIF(regexp_extract(m.title, '[(]([0-9]{4})[)]', 1), '') AS INTEGER) AS release_year,
         year(make_timestamp(r.rated_at * 1000000)) AS year
  FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id
  WHERE r.rating IS NOT NULL AND r.rated_at IS NOT NULL
),
-- One copy of every row for each later year whose model learns from it.
train AS (SELECT y.year AS model, d.* EXCLUDE (year)
          FROM d JOIN (SELECT DISTINCT year FROM d) y ON d.year < y.year),
mu AS (SELECT model, avg(rating) AS mu, count(*) AS n_train FROM train GROUP BY model),
bm AS (SELECT model, movie_id, sum(rating - mu) / (count(*) + 5) AS bm FROM train JOIN mu USING (model) GROUP BY ALL),
t1 AS (SELECT train.*, rating - mu - bm AS e FROM train JOIN mu USING (model) JOIN bm USING (model, movie_id)),
bu AS (SELECT model, user_id, sum(e) / (count(*) + 5) AS bu FROM t1 GROUP BY ALL),
t2 AS (SELECT t1.* EXCLUDE (e), e - bu AS e FROM t1 JOIN bu USING (model, user_id)),
bg AS (SELECT model, genres, sum(e) / (count(*) + 5) AS bg FROM t2 GROUP BY ALL),
t3 AS (SELECT t2.* EXCLUDE (e), e - bg AS e
       FROM t2 JOIN bg ON t2.model = bg.model AND t2.genres IS NOT DISTINCT FROM bg.genres),
br AS (SELECT model, release_year, sum(e) / (count(*) + 5) AS br FROM t3 GROUP BY ALL),
scored AS (
  SELECT d.year, mu.n_train, bm.bm IS NOT NULL AND bu.bu IS NOT NULL AS known, d.rating - mu.mu AS e0,
         d.rating - mu.mu - bm.bm - bu.bu - bg.bg - br.br AS e4
  FROM d JOIN mu ON d.year = mu.model
  LEFT JOIN bm ON bm.model = d.year AND bm.movie_id = d.movie_id
  LEFT JOIN bu ON bu.model = d.year AND bu.user_id = d.user_id
  LEFT JOIN bg ON bg.model = d.year AND bg.genres IS NOT DISTINCT FROM d.genres
  LEFT JOIN br ON br.model = d.year AND br.release_year IS NOT DISTINCT FROM d.release_year
)
SELECT year, any_value(n_train) AS n_train, count(*) AS n_test, count(*) FILTER (known) AS n_scored,
       sqrt(avg(e0 * e0) FILTER (known)) AS mean_rmse, sqrt(avg(e4 * e4) FILTER (known)) AS rmse
FROM scored GROUP BY year
