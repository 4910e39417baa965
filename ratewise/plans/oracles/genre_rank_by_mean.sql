WITH obs AS (
  SELECT r.user_id, r.movie_id, r.rating, r.rated_at, m.title, m.genres,
         TRY_CAST(NULLIF(regexp_extract(m.title, '[(]([0-9]{4})[)]', 1), '') AS INTEGER) AS release_year
  FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id
),
g AS (SELECT genres, avg(rating) AS avg_rating, count(*) AS n FROM obs WHERE rating IS NOT NULL GROUP BY genres)
SELECT genres, avg_rating, n,
       CAST(row_number() OVER (ORDER BY avg_rating, genres NULLS LAST) AS INTEGER) AS rank
FROM g
