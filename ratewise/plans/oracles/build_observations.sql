WITH obs AS (
  SELECT r.user_id, r.movie_id, r.rating, r.rated_at, m.title, m.genres,
         TRY_CAST(NULLIF(regexp_extract(m.title, '[(]([0-9]{4})[)]', 1), '') AS INTEGER) AS release_year
  FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id
)
SELECT user_id, movie_id, rating, rated_at, title, genres, release_year FROM obs
