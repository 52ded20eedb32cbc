WITH RECURSIVE tokens AS (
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
links AS (SELECT user_a AS u, user_b AS v FROM pairs UNION ALL SELECT user_b, user_a FROM pairs),
reach(u, v) AS (
    SELECT DISTINCT u, u FROM links
    UNION
    SELECT r.u, l.v FROM reach r JOIN links l ON l.u = r.v
),
comp AS (SELECT u AS user_id, min(v) AS component_id FROM reach GROUP BY u)
SELECT user_id, component_id, CAST(count(*) OVER (PARTITION BY component_id) AS BIGINT) AS component_size
FROM comp
