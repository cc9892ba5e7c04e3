WITH mentions AS (
    SELECT 'dim_streamers' AS dimension, user_id AS member_id, nullif(user_name, '') AS member_name, *
    FROM ${stream_elements}
    UNION ALL SELECT 'dim_games', game_id, nullif(game_name, ''), * FROM ${stream_elements}
), candidates AS (
    SELECT dimension, member_id, member_name, if(member_name IS NULL, 'unknown', 'stream') AS origin,
        snapshot_timestamp AS loaded_at, file_path, list_position, false AS in_fact
    FROM mentions
    UNION ALL
    SELECT 'dim_streamers', user_id, display_name, 'lookup', loaded_at, file_path, list_position, false
    FROM ${user_elements}
    UNION ALL
    SELECT 'dim_games', game_id, game_name, 'lookup', loaded_at, file_path, list_position, false FROM ${game_elements}
    UNION ALL SELECT 'dim_streamers', user_id, NULL, 'unknown', NULL, NULL, NULL, true FROM fact_history
    UNION ALL SELECT 'dim_games', game_id, NULL, 'unknown', NULL, NULL, NULL, true FROM fact_history
)
SELECT dimension, member_id, member_name, origin, count(*) FILTER (in_fact) OVER member AS fact_rows
FROM candidates
WHERE member_id IS NOT NULL
WINDOW member AS (PARTITION BY dimension, member_id)
QUALIFY row_number() OVER (member ORDER BY origin, loaded_at DESC NULLS FIRST, file_path DESC, list_position DESC) = 1
