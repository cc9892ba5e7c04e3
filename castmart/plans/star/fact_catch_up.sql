SELECT *
FROM ${unmerged_snapshots}
WHERE stream_id IS NOT NULL AND user_id IS NOT NULL AND game_id IS NOT NULL AND viewer_count IS NOT NULL
