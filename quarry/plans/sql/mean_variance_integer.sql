WITH trimmed AS (
    SELECT line_id, source, trim(value_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS s FROM number_lines
),
vals AS (
    SELECT line_id, source, TRY_CAST(s AS BIGINT) AS x
    FROM trimmed
    WHERE regexp_full_match(s, '[+-]?[0-9]+') AND TRY_CAST(s AS BIGINT) IS NOT NULL
),
m AS (
    SELECT count(x) AS n, sum(CAST(x AS HUGEINT)) AS t, sum(CAST(x AS HUGEINT) * CAST(x AS HUGEINT)) AS s
    FROM vals
),
q AS (
    SELECT n, CASE WHEN n > 0 THEN sign(t) * (abs(t) // n) END AS mean_int,
           CASE WHEN n > 0 THEN s // n END AS sq_int
    FROM m
)
SELECT CAST(n AS BIGINT) AS n, CAST(mean_int AS DECIMAL(38,0)) AS mean_int,
       CAST(sq_int - mean_int * mean_int AS DECIMAL(38,0)) AS variance_int
FROM q
