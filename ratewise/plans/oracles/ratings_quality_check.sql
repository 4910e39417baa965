SELECT count(*) AS rows,
       count(*) FILTER (WHERE rating IS NULL) AS null_rating,
       count(*) FILTER (WHERE rating IS NOT NULL AND (rating < 0.5 OR rating > 5)) AS out_of_range,
       count(*) FILTER (WHERE rating BETWEEN 0.5 AND 5 AND rating * 2 <> floor(rating * 2)) AS off_scale,
       count(*) FILTER (WHERE rated_at IS NULL) AS null_rated_at,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings)) AS repeated_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id FROM ratings)) AS repeated_pairs,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = ratings.movie_id)) AS orphan_rows
FROM ratings
