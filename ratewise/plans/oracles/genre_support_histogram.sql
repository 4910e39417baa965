WITH obs AS (
  SELECT r.user_id, r.movie_id, r.rating, r.rated_at, m.title, m.genres,
         TRY_CAST(NULLIF(regexp_extract(m.title, '[(]([0-9]{4})[)]', 1), '') AS INTEGER) AS release_year
  FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id
),
v AS (SELECT log10(count(*)) AS x FROM obs GROUP BY genres),
b AS (SELECT CAST(ceil(round(x / 0.15, 9) - 0.5) AS BIGINT) AS bin, count(*) AS n FROM v WHERE x IS NOT NULL GROUP BY 1)
SELECT bin, CAST((bin - 0.5) * 0.15 AS DOUBLE) AS lower, CAST((bin + 0.5) * 0.15 AS DOUBLE) AS upper, n FROM b
