WITH scores AS (
    SELECT user_id, movie_id, avg(rating) AS x FROM ratings SEMI JOIN movies USING (movie_id)
    WHERE rating IS NOT NULL GROUP BY ALL
)
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS raters,
       CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN round(corr(a.x, b.x), 6) END AS similarity
FROM scores a JOIN scores b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
GROUP BY ALL HAVING count(*) >= 20
