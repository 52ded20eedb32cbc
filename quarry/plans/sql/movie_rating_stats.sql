SELECT m.movie_id, CAST(count(r.rating) AS BIGINT) AS n, avg(r.rating) AS mean_rating,
       var_pop(r.rating) AS var_rating, min(r.rating) AS min_rating, max(r.rating) AS max_rating,
       CAST(median(r.rating) AS DOUBLE) AS median_rating
FROM movies m JOIN ratings r ON r.movie_id = m.movie_id
WHERE r.rating IS NOT NULL
GROUP BY m.movie_id
