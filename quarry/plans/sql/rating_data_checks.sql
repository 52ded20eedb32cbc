SELECT 'movies' AS table_name, 'repeated_id' AS check_name,
       CAST(coalesce(sum(c), 0) AS BIGINT) AS failing_rows
FROM (SELECT movie_id, count(*) AS c FROM movies GROUP BY movie_id HAVING count(*) > 1)
UNION ALL
SELECT 'ratings', 'null_rating', count(*) FROM ratings WHERE rating IS NULL
UNION ALL
SELECT 'ratings', 'bad_rating', count(*) FROM ratings
WHERE rating IS NOT NULL AND rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
UNION ALL
SELECT 'ratings', 'unknown_movie', count(*) FROM ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies)
UNION ALL
SELECT 'ratings', 'repeated_row', coalesce(sum(c - 1), 0)
FROM (SELECT count(*) AS c FROM ratings GROUP BY user_id, movie_id, rating, rated_at)
UNION ALL
SELECT 'tags', 'unknown_movie', count(*) FROM tags WHERE movie_id NOT IN (SELECT movie_id FROM movies)
UNION ALL
SELECT 'tags', 'repeated_row', coalesce(sum(c - 1), 0)
FROM (SELECT count(*) AS c FROM tags GROUP BY user_id, movie_id, tag, tagged_at)
UNION ALL
SELECT 'tags', 'blank_tag', count(*) FROM tags WHERE regexp_full_match(tag, '[\s\v\p{Z}\x1C-\x1F\x85]*')
