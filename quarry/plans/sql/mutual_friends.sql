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
shared AS (
    SELECT p.user_a, p.user_b, ea.friend_id AS m
    FROM pairs p
    JOIN edges ea ON ea.user_id = p.user_a
    JOIN edges eb ON eb.user_id = p.user_b AND eb.friend_id = ea.friend_id
    WHERE ea.friend_id <> p.user_a AND ea.friend_id <> p.user_b
),
mutual AS (
    SELECT p.user_a, p.user_b,
           coalesce(list_sort(list(s.m) FILTER (WHERE s.m IS NOT NULL)), []::BIGINT[]) AS mutual_friends,
           CAST(count(s.m) AS BIGINT) AS mutual_count
    FROM pairs p LEFT JOIN shared s ON s.user_a = p.user_a AND s.user_b = p.user_b
    GROUP BY p.user_a, p.user_b
)
SELECT * FROM mutual
