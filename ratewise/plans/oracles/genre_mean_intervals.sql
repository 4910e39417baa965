WITH obs AS (
  SELECT r.user_id, r.movie_id, r.rating, r.rated_at, m.title, m.genres,
         TRY_CAST(NULLIF(regexp_extract(m.title, '[(]([0-9]{4})[)]', 1), '') AS INTEGER) AS release_year
  FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id
),
g AS (
  SELECT genres, count(*) AS n, avg(rating) AS avg_rating, stddev_samp(rating) / sqrt(count(*)) AS se
  FROM obs WHERE rating IS NOT NULL GROUP BY genres
)
SELECT genres, n, avg_rating, se, avg_rating - 2 * se AS lower, avg_rating + 2 * se AS upper FROM g
