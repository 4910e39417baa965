WITH v AS (SELECT avg(rating) AS x FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id),
b AS (SELECT CAST(ceil(round(x / 1.0, 9) - 0.5) AS BIGINT) AS bin, count(*) AS n FROM v GROUP BY 1)
SELECT bin, CAST(bin - 0.5 AS DOUBLE) AS lower, CAST(bin + 0.5 AS DOUBLE) AS upper, n,
       (SELECT avg(rating) FROM ratings) AS mean_rating
FROM b
