WITH first AS (
    SELECT * FROM posts
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1
),
places AS (
    SELECT place, lat, lon FROM gazetteer
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY priority) = 1
)
SELECT f.post_id, f."user".location AS location, p.place, p.lat, p.lon
FROM first f JOIN places p ON p.place = lower(regexp_replace(f."user".location, '^[\s\v\p{Z}]+|[\s\v\p{Z}]+$', '', 'g'))
