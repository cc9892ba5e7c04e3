SELECT game_id, n AS observations, counts[(n * 50 + 99) // 100] AS p50, counts[(n * 90 + 99) // 100] AS p90,
       counts[(n * 99 + 99) // 100] AS p99, counts[n] AS max_viewers
FROM (
    SELECT game_id, count(*) AS n, list(viewer_count ORDER BY viewer_count) AS counts
    FROM fact_history
    WHERE viewer_count IS NOT NULL AND game_id <> ''
    GROUP BY game_id
)
