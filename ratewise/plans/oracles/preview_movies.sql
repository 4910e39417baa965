SELECT m.movie_id, m.title, m.genres, TRY_CAST(NULLIF(regexp_extract(m.title, '[(]([0-9]{4})[)]', 1), '') AS INTEGER) AS release_year FROM movies m ORDER BY m.movie_id LIMIT 6
