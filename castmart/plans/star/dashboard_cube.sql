SELECT grouping(snapshot_date, game_id, language)::INTEGER AS rollup_level, snapshot_date, game_id, language,
       count(*) AS snapshot_count, coalesce(sum(viewer_count), 0)::BIGINT AS total_viewers,
       count(DISTINCT stream_id) AS unique_streams, count(DISTINCT user_id) AS unique_streamers
FROM (SELECT *, snapshot_timestamp::DATE AS snapshot_date FROM fact_history)
GROUP BY CUBE (snapshot_date, game_id, language)
HAVING count(*) > 0
