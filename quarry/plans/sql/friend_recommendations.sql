WITH edges AS (
    SELECT DISTINCT user_id AS u, try_cast(token AS BIGINT) AS v
    FROM (SELECT user_id, regexp_replace(unnest(string_split(friends, ',')), '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS token FROM friend_lists)
    WHERE regexp_full_match(token, '[0-9]+') AND try_cast(token AS BIGINT) <> user_id
), friends AS (
    SELECT a.u, a.v FROM edges a JOIN edges b ON a.u = b.v AND a.v = b.u
), shared AS (
    SELECT x.u, y.u AS c, count(*) AS n FROM friends x JOIN friends y ON x.v = y.v AND x.u <> y.u GROUP BY ALL
)
SELECT u AS user_id, CAST(row_number() OVER (PARTITION BY u ORDER BY n DESC, c) AS INTEGER) AS rank, c AS candidate_id, n AS mutual_count
FROM shared WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.u = shared.u AND e.v = shared.c)
QUALIFY rank <= 10
