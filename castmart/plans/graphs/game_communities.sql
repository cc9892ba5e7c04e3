WITH RECURSIVE
games AS (
    SELECT game_id, other_game_id AS nearest_game_id
    FROM (SELECT DISTINCT game_id FROM fact_history WHERE user_id IS NOT NULL AND game_id <> '')
    LEFT JOIN (SELECT * FROM ${similar_games} WHERE place = 1) USING (game_id)
),
links AS (
    SELECT unnest([game_id, nearest_game_id]) AS a, unnest([nearest_game_id, game_id]) AS b
    FROM games
    WHERE nearest_game_id IS NOT NULL
),
reach AS (
    SELECT game_id, game_id AS reached FROM games
    UNION
    SELECT game_id, b FROM reach JOIN links ON a = reached
)
SELECT game_id, nearest_game_id, min(reached) AS community_id, count(*) AS community_size
FROM games
JOIN reach USING (game_id)
GROUP BY game_id, nearest_game_id
