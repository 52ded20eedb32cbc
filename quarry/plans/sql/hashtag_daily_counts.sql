WITH first_posts AS (
    SELECT post_id, created_at, text, "user".id AS author FROM posts
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1
), tags AS (
    SELECT DISTINCT post_id, CAST(created_at AS DATE) AS day, author,
           lower(unnest(regexp_extract_all(text, '(?:^|[^A-Za-z0-9_])(#[A-Za-z0-9_]+)', 1))) AS hashtag
    FROM first_posts
)
SELECT day, hashtag, count(*) AS posts, count(DISTINCT author) AS authors FROM tags GROUP BY ALL
