WITH
streams AS ${stg_streams},
users AS ${stg_users},
games AS ${stg_games},
tests (model, test_name, column_name, failures) AS (
    SELECT 'stg_streams', 'not_null', unnest(['stream_id', 'viewer_count', 'user_id', 'game_id']),
           count(*) - unnest([count(stream_id), count(viewer_count), count(user_id), count(game_id)])
    FROM streams
    UNION ALL
    SELECT 'fact_stream_snapshots', 'not_null', unnest(['stream_snapshot_id', 'viewer_count', 'user_id', 'game_id']),
           count(*) - unnest([count(stream_snapshot_id), count(viewer_count), count(user_id), count(game_id)])
    FROM fact_history
    UNION ALL
    SELECT 'stg_users', 'not_null', 'user_id', count(*) - count(user_id) FROM users
    UNION ALL
    SELECT 'stg_games', 'not_null', 'game_id', count(*) - count(game_id) FROM games
    UNION ALL
    SELECT 'stg_users', 'unique', 'user_id', count(*)
    FROM (SELECT 1 FROM users GROUP BY user_id HAVING count(user_id) > 1)
    UNION ALL
    SELECT 'stg_games', 'unique', 'game_id', count(*)
    FROM (SELECT 1 FROM games GROUP BY game_id HAVING count(game_id) > 1)
    UNION ALL
    SELECT 'fact_stream_snapshots', 'unique', 'stream_snapshot_id', count(*)
    FROM (SELECT 1 FROM fact_history GROUP BY stream_snapshot_id HAVING count(stream_snapshot_id) > 1)
    UNION ALL
    SELECT 'stg_streams', 'unique_combination', 'stream_id,snapshot_timestamp', count(*)
    FROM (SELECT 1 FROM streams GROUP BY stream_id, snapshot_timestamp HAVING count(*) > 1)
)
SELECT *, failures = 0 AS passed FROM tests
