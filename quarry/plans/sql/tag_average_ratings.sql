SELECT m.movie_id, m.title, 'action' AS tag, avg(r.rating) AS avg_rating
FROM movies m JOIN ratings r ON r.movie_id = m.movie_id
WHERE EXISTS (SELECT 1 FROM tags t WHERE t.movie_id = m.movie_id AND t.tag = 'action')
GROUP BY m.movie_id, m.title
