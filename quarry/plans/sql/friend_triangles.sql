WITH tokens AS (
    SELECT user_id, trim(t, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS token
    FROM (SELECT user_id, unnest(string_split(coalesce(friends, ''), ',')) AS t FROM friend_lists)
),
edges AS (
    SELECT DISTINCT user_id, TRY_CAST(token AS BIGINT) AS friend_id
    FROM tokens
    WHERE regexp_full_match(token, '[0-9]+')
      AND TRY_CAST(token AS BIGINT) IS NOT NULL
      AND TRY_CAST(token AS BIGINT) <> user_id
),
pairs AS (
    SELECT e.user_id AS user_a, e.friend_id AS user_b
    FROM edges e JOIN edges r ON r.user_id = e.friend_id AND r.friend_id = e.user_id
    WHERE e.user_id < e.friend_id
),
deg AS (
    SELECT user_id, count(*) AS degree
    FROM (SELECT user_a AS user_id FROM pairs UNION ALL SELECT user_b FROM pairs)
    GROUP BY user_id
),
tri AS (
    SELECT p1.user_a AS x, p1.user_b AS y, p2.user_b AS z
    FROM pairs p1
    JOIN pairs p2 ON p2.user_a = p1.user_a AND p2.user_b > p1.user_b
    JOIN pairs p3 ON p3.user_a = p1.user_b AND p3.user_b = p2.user_b
),
per AS (
    SELECT v AS user_id, count(*) AS triangles
    FROM (SELECT x AS v FROM tri UNION ALL SELECT y FROM tri UNION ALL SELECT z FROM tri)
    GROUP BY v
)
SELECT d.user_id, CAST(d.degree AS BIGINT) AS degree, CAST(coalesce(p.triangles, 0) AS BIGINT) AS triangles,
       CASE WHEN d.degree >= 2 THEN 2.0 * coalesce(p.triangles, 0) / (d.degree * (d.degree - 1)) END AS clustering
FROM deg d LEFT JOIN per p ON p.user_id = d.user_id
