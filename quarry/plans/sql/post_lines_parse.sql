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
)
SELECT * FROM parsed
