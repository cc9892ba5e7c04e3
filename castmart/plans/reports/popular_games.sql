SELECT game_name, count(DISTINCT stream_id) AS unique_streams, avg(viewer_count) AS avg_viewers
FROM fact_history
JOIN ${stg_games} USING (game_id)
GROUP BY game_name
ORDER BY unique_streams DESC
