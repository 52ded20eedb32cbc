WITH trimmed AS (
    SELECT line_id, source, trim(value_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS s FROM number_lines
),
vals AS (
    SELECT line_id, source, TRY_CAST(s AS BIGINT) AS x
    FROM trimmed
    WHERE regexp_full_match(s, '[+-]?[0-9]+') AND TRY_CAST(s AS BIGINT) IS NOT NULL
)
SELECT source, CAST(count(*) AS BIGINT) AS n, min(x) AS min_value, max(x) AS max_value,
       CAST(median(x) AS DOUBLE) AS median
FROM vals GROUP BY source
