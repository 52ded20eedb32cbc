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
listed AS (SELECT user_id, count(*) AS listed FROM edges GROUP BY user_id)
SELECT d.user_id, CAST(d.degree AS BIGINT) AS degree, CAST(coalesce(l.listed, 0) AS BIGINT) AS listed
FROM deg d LEFT JOIN listed l ON l.user_id = d.user_id
