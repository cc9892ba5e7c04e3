WITH totals AS (
    SELECT game_id, sum(viewer_count) AS total, count(*) OVER (PARTITION BY game_id) AS n,
           row_number() OVER (PARTITION BY game_id ORDER BY sum(viewer_count) DESC) AS place
    FROM fact_history
    WHERE user_id IS NOT NULL AND viewer_count >= 0 AND game_id <> ''
    GROUP BY game_id, user_id
)
SELECT game_id, n AS streamers, sum(total)::BIGINT AS total_viewers,
       sum(total) FILTER (place <= 10) / nullif(sum(total), 0) AS top_ten_share,
       sum(total * (n + 1 - 2 * place)) / n / nullif(sum(total), 0) AS gini
FROM totals
GROUP BY game_id, n
