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
)
SELECT user_id, list_sort(list(friend_id)) AS friends
FROM edges GROUP BY user_id
