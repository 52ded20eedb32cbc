WITH average AS (
    SELECT m.movie_id, m.title, m.genres, avg(r.rating) AS avg_rating
    FROM movies m JOIN ratings r ON r.movie_id = m.movie_id
    GROUP BY ALL
), lowest AS (
    SELECT * FROM average WHERE avg_rating IS NOT NULL ORDER BY avg_rating, movie_id LIMIT 10
), tagged AS (
    SELECT * FROM average WHERE movie_id IN (SELECT movie_id FROM tags WHERE tag = 'action')
)
SELECT 'average' AS report, movie_id, title, avg_rating FROM average
UNION ALL SELECT 'lowest', movie_id, title, avg_rating FROM lowest
UNION ALL SELECT 'tag', movie_id, title, avg_rating FROM tagged
UNION ALL SELECT 'tag_genre', movie_id, title, avg_rating FROM tagged WHERE contains(genres, 'Thriller')
