WITH d AS (SELECT rating FROM ratings WHERE rating IS NOT NULL),
q AS (SELECT DISTINCT unnest(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1])) AS cut FROM d),
cuts AS (SELECT cut, lag(cut) OVER (ORDER BY cut) AS before, count(*) OVER () AS n_cuts, row_number() OVER (ORDER BY cut) AS i FROM q),
bounds AS (SELECT coalesce(before, cut) AS lower, cut AS upper, i = least(2, n_cuts) AS lowest
           FROM cuts WHERE before IS NOT NULL OR n_cuts = 1),
counted AS (SELECT lower, upper, count(*) AS n
            FROM bounds JOIN d ON d.rating <= upper AND (d.rating > lower OR lowest AND d.rating = lower) GROUP BY ALL)
SELECT row_number() OVER (ORDER BY lower, upper) AS stratum, lower, upper, n, CAST(ceil(CAST(0.1 AS DECIMAL(3, 1)) * n) AS BIGINT) AS quota
FROM counted
