-- All staged streams as fact rows.
SELECT md5(coalesce(stream_id, '') || coalesce(strftime(snapshot_timestamp, '%Y-%m-%d %H:%M:%S.%g'), ''))
           AS stream_snapshot_id,
       stream_id, user_id, game_id, viewer_count, stream_title, language, started_at_timestamp, snapshot_timestamp
FROM ${stg_streams}
