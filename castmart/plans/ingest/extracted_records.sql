-- One row per record that an extraction lands, in any feed.
WITH streams AS ${pulled_streams}
SELECT collector, pulled_at, 'streams' AS feed, stream_id AS record_id FROM streams
UNION ALL
SELECT DISTINCT collector, pulled_at, 'users', user_id FROM streams JOIN user_directory USING (user_id)
UNION ALL
SELECT DISTINCT collector, pulled_at, 'games', game_id FROM streams JOIN game_catalog USING (game_id)
WHERE game_id <> ''
