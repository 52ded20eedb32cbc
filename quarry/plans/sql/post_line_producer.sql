WITH places AS (
    SELECT place, lat, lon FROM gazetteer
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY priority) = 1
)
SELECT f.post_id, f.received_at,
       printf('%.7f', p.lat) || '@' || printf('%.7f', p.lon) || '#'
       || regexp_replace(regexp_replace(f.text, '[^\x09-\x0D\x20-\x7E]', '', 'g'), '[\r\n]', ' ', 'g') AS value
FROM posts f JOIN places p ON p.place = lower(regexp_replace(f."user".location, '^[\s\v\p{Z}]+|[\s\v\p{Z}]+$', '', 'g'))
WHERE regexp_matches(f.text, '(^|[^A-Za-z0-9_])#[cC][lL][eE][aA][nN][rR][iI][vV][eE][rR][sS]($|[^A-Za-z0-9_])')
