WITH first AS (
    SELECT * FROM posts
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1
)
SELECT post_id, created_at, "user".id AS author_id, text FROM first
WHERE regexp_matches(text, '(^|[^A-Za-z0-9_])#[cC][lL][eE][aA][nN][rR][iI][vV][eE][rR][sS]($|[^A-Za-z0-9_])')
