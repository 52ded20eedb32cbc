WITH avgs AS (
    SELECT m.movie_id, m.title, avg(r.rating) AS avg_rating
    FROM movies m JOIN ratings r ON r.movie_id = m.movie_id
    GROUP BY m.movie_id, m.title
)
SELECT CAST(row_number() OVER (ORDER BY avg_rating, movie_id) AS INTEGER) AS rank, movie_id, title, avg_rating
FROM avgs WHERE avg_rating IS NOT NULL
ORDER BY avg_rating, movie_id LIMIT 10
