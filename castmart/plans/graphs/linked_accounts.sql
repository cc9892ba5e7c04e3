WITH RECURSIVE
borne AS (
    SELECT DISTINCT user_id, nullif(lower(unnest([user_login, display_name])), '') AS label
    FROM ${user_elements}
    WHERE user_id IS NOT NULL
),
links AS (SELECT DISTINCT x.user_id AS a, y.user_id AS b FROM borne x JOIN borne y USING (label)),
reach AS (
    SELECT user_id, user_id AS reached FROM borne
    UNION
    SELECT user_id, b FROM reach JOIN links ON a = reached
)
SELECT user_id, name_count, min(reached) AS group_id, count(*) AS group_size
FROM (SELECT user_id, count(label) AS name_count FROM borne GROUP BY user_id)
JOIN reach USING (user_id)
GROUP BY user_id, name_count
