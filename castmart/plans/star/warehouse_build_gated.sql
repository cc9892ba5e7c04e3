WITH chains AS (
    SELECT 'stg_streams' AS staging, 'fact_stream_snapshots' AS target, count(*) AS staged,
           (SELECT count(*) FROM ${fact_first_load}) AS built,
           least(count(stream_id), count(user_id), count(game_id), count(viewer_count)) = count(*) AS passed
    FROM ${stg_streams}
    UNION ALL SELECT 'stg_users', 'dim_streamers', count(*), count(*), count(user_id) = count(*) FROM ${stg_users}
    UNION ALL SELECT 'stg_games', 'dim_games', count(*), count(*), count(game_id) = count(*) FROM ${stg_games}
)
SELECT staging AS model, CASE WHEN passed THEN 'passed' ELSE 'failed' END AS status, staged AS row_count FROM chains
UNION ALL
SELECT target, CASE WHEN passed THEN 'passed' ELSE 'skipped' END, CASE WHEN passed THEN built END FROM chains
