WITH first AS (
    SELECT * FROM posts
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1
)
SELECT post_id, regexp_replace(text, '[^\x09-\x0D\x20-\x7E]', '', 'g') AS clean_text FROM first
