WITH genres AS (
    SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies
)
SELECT g.genre, CAST(count(DISTINCT g.movie_id) AS BIGINT) AS movies, CAST(count(*) AS BIGINT) AS ratings,
       avg(r.rating) AS avg_rating
FROM genres g JOIN ratings r ON r.movie_id = g.movie_id
WHERE g.genre <> '(no genres listed)' AND r.rating IS NOT NULL
GROUP BY g.genre
