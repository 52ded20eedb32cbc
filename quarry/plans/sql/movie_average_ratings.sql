SELECT m.movie_id, avg(r.rating) AS avg_rating
FROM movies m JOIN ratings r ON r.movie_id = m.movie_id
GROUP BY m.movie_id
