WITH first AS (
    SELECT * FROM posts
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1
),
cleaned AS (SELECT post_id AS id, regexp_replace(text, '[^\x09-\x0D\x20-\x7E]', '', 'g') AS clean_text FROM first),
sentences AS (
    SELECT id, regexp_extract(clean_text, '(?s)^[\s\v\x1C-\x1F\x85\p{Z}]*(.*?)(?:[.!?]+(?:[\s\v\x1C-\x1F\x85\p{Z}]|$)|$)', 1) AS sentence FROM cleaned
),
toks AS (
    SELECT id, regexp_extract_all(lower(sentence), '[a-z'']+') AS t FROM sentences
),
tok_rows AS (
    SELECT id, unnest(t) AS tok, unnest(range(1, len(t) + 1)) AS i, t FROM toks
),
weighted AS (
    SELECT r.id,
           CASE WHEN r.i > 1 AND r.t[r.i - 1] IN ('not', 'no', 'never') THEN -l.weight ELSE l.weight END AS w
    FROM tok_rows r JOIN lexicon l ON l.word = r.tok
),
scores AS (
    SELECT s.id, CAST(coalesce(sum(w.w), 0) AS INTEGER) AS score
    FROM sentences s LEFT JOIN weighted w ON w.id = s.id
    GROUP BY s.id
),
labels AS (
    SELECT id, score,
           CASE WHEN score <= -3 THEN 'very_negative' WHEN score < 0 THEN 'negative'
                WHEN score = 0 THEN 'neutral' WHEN score < 3 THEN 'positive'
                ELSE 'very_positive' END AS sentiment
    FROM scores
)
SELECT id AS post_id, score, sentiment FROM labels
