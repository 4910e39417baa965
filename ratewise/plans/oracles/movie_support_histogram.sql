WITH v AS (SELECT log10(count(*)) AS x FROM ratings GROUP BY movie_id),
b AS (SELECT CAST(ceil(round(x / 0.15, 9) - 0.5) AS BIGINT) AS bin, count(*) AS n FROM v WHERE x IS NOT NULL GROUP BY 1)
SELECT bin, CAST((bin - 0.5) * 0.15 AS DOUBLE) AS lower, CAST((bin + 0.5) * 0.15 AS DOUBLE) AS upper, n FROM b
