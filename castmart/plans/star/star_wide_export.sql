SELECT stream_snapshot_id, snapshot_timestamp::DATE AS snapshot_date, snapshot_timestamp, stream_id, user_id,
       display_name, created_at AS account_created_at, game_id, game_name, box_art_url, viewer_count, language
FROM fact_history
JOIN ${stg_users} USING (user_id)
JOIN ${stg_games} USING (game_id)
