WITH d AS (
  SELECT r.user_id, r.movie_id, r.rating, m.genres,
         TRY_CAST(NULLIF(regexp_extract(m.title, '[(]([0-9]{4})[)]', 1), '') AS INTEGER) AS release_year
  FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id WHERE rating IS NOT NULL
),
mu AS (SELECT avg(rating) AS mu FROM d),
bm AS (SELECT d.movie_id, sum(d.rating - mu.mu) / (count(*) + 5) AS effect FROM d, mu GROUP BY d.movie_id),
bu AS (SELECT d.user_id, sum(d.rating - mu.mu - bm.effect) / (count(*) + 5) AS effect
       FROM d JOIN bm USING (movie_id), mu GROUP BY d.user_id),
bg AS (SELECT d.genres, sum(d.rating - mu.mu - bm.effect - bu.effect) / (count(*) + 5) AS effect
       FROM d JOIN bm USING (movie_id) JOIN bu USING (user_id), mu GROUP BY d.genres),
by_ AS (SELECT d.release_year, sum(d.rating - mu.mu - bm.effect - bu.effect - bg.effect) / (count(*) + 5) AS effect
        FROM d JOIN bm USING (movie_id) JOIN bu USING (user_id)
        JOIN bg ON d.genres IS NOT DISTINCT FROM bg.genres, mu GROUP BY d.release_year),
candidates AS (
  SELECT bu.user_id, m.movie_id, m.title, mu.mu + bm.effect + bu.effect + bg.effect + by_.effect AS prediction
  FROM movies m JOIN bm USING (movie_id)
  JOIN bg ON m.genres IS NOT DISTINCT FROM bg.genres
  JOIN by_ ON TRY_CAST(NULLIF(regexp_extract(m.title, '[(]([0-9]{4})[)]', 1), '') AS INTEGER)
              IS NOT DISTINCT FROM by_.release_year, bu, mu
  WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = bu.user_id AND r.movie_id = m.movie_id)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(prediction, 9) DESC, movie_id) AS rank FROM candidates
)
SELECT user_id, rank, movie_id, title, prediction FROM ranked WHERE rank <= 10
