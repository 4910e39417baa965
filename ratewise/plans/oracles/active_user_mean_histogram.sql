WITH 
v AS (SELECT avg(rating) AS x FROM ratings WHERE rating IS NOT NULL GROUP BY user_id HAVING count(*) >= 100),
r AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS cnt FROM v),
w AS (SELECT (hi - lo) / 29 AS w, lo, hi FROM r),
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
