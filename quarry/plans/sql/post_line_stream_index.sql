WITH split AS (
    SELECT seq, received_at, value, strpos(value, '#') AS h FROM post_lines
),
parts AS (
    SELECT seq, received_at, value,
           CASE WHEN h > 0 THEN substr(value, 1, h - 1) END AS head,
           CASE WHEN h > 0 THEN substr(value, h + 1) END AS text
    FROM split
),
halves AS (
    SELECT *, substr(head, 1, strpos(head, '@') - 1) AS lat_s, substr(head, strpos(head, '@') + 1) AS lon_s
    FROM parts WHERE strpos(head, '@') > 0
),
parsed AS (
    SELECT seq, received_at, CAST(lat_s AS DOUBLE) AS lat, CAST(lon_s AS DOUBLE) AS lon, text
    FROM halves
    WHERE regexp_full_match(lat_s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND regexp_full_match(lon_s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
),
lined AS (SELECT seq AS id, text FROM parsed),
sentences AS (
    SELECT id, regexp_extract(text, '(?s)^[\s\v\x1C-\x1F\x85\p{Z}]*(.*?)(?:[.!?]+(?:[\s\v\x1C-\x1F\x85\p{Z}]|$)|$)', 1) AS sentence FROM lined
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
SELECT p.seq AS _id, strftime(timezone('UTC', p.received_at), '%Y-%m-%d %H:%M:%S.%f') AS "timestamp",
       printf('%.7f,%.7f', p.lat, p.lon) AS coordinates, p.text AS tweet, b.sentiment
FROM parsed p JOIN labels b ON b.id = p.seq
