WITH first AS (
    SELECT * FROM posts
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1
),
places AS (
    SELECT place, lat, lon FROM gazetteer
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY priority) = 1
),
located AS (
    SELECT f.post_id AS id, f.created_at, regexp_replace(f.text, '[^\x09-\x0D\x20-\x7E]', '', 'g') AS clean_text, p.place, p.lat, p.lon
    FROM first f JOIN places p ON p.place = lower(regexp_replace(f."user".location, '^[\s\v\p{Z}]+|[\s\v\p{Z}]+$', '', 'g'))
    WHERE regexp_matches(f.text, '(^|[^A-Za-z0-9_])#[cC][lL][eE][aA][nN][rR][iI][vV][eE][rR][sS]($|[^A-Za-z0-9_])')
),
sentences AS (
    SELECT id, regexp_extract(clean_text, '(?s)^[\s\v\x1C-\x1F\x85\p{Z}]*(.*?)(?:[.!?]+(?:[\s\v\x1C-\x1F\x85\p{Z}]|$)|$)', 1) AS sentence FROM located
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
),
docs AS (
    SELECT l.id AS post_id, l.created_at, l.place, l.lat, l.lon, b.score,
           strftime(timezone('UTC', l.created_at), '%Y-%m-%d %H:%M:%S.%f') AS "timestamp",
           printf('%.7f,%.7f', l.lat, l.lon) AS coordinates,
           l.clean_text AS tweet, b.sentiment
    FROM located l JOIN labels b ON b.id = l.id
)
SELECT place, lat, lon, count(*) AS posts,
       count(*) FILTER (WHERE sentiment = 'very_negative') AS very_negative,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative,
       count(*) FILTER (WHERE sentiment = 'neutral') AS neutral,
       count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'very_positive') AS very_positive,
       avg(score) AS avg_score
FROM docs GROUP BY place, lat, lon
