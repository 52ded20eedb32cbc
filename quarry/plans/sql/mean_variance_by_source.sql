WITH trimmed AS (
    SELECT line_id, source, trim(value_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS s FROM number_lines
),
vals AS (
    SELECT line_id, source, TRY_CAST(s AS BIGINT) AS x
    FROM trimmed
    WHERE regexp_full_match(s, '[+-]?[0-9]+') AND TRY_CAST(s AS BIGINT) IS NOT NULL
),
m AS (
    SELECT source, count(x) AS n, sum(CAST(x AS HUGEINT)) AS t,
           sum(CAST(x AS HUGEINT) * CAST(x AS HUGEINT)) AS s
    FROM vals GROUP BY source
)
SELECT source, CAST(n AS BIGINT) AS n, CAST(t AS DOUBLE) / n AS mean,
       CAST(n * s - t * t AS DOUBLE) / n / n AS variance
FROM m
