WITH
used AS (SELECT * FROM fact_history WHERE user_id IS NOT NULL AND viewer_count IS NOT NULL),
totals AS (SELECT user_id, sum(viewer_count)::BIGINT AS total_viewers FROM used GROUP BY user_id),
main_games AS (
    SELECT user_id, game_id AS main_game_id
    FROM used
    WHERE game_id <> ''
    GROUP BY user_id, game_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, game_id) = 1
)
SELECT user_id, total_viewers, rank() OVER board AS overall_rank,
       sum(total_viewers) OVER board / nullif(sum(total_viewers) OVER (), 0) AS cumulative_share, main_game_id
FROM totals
LEFT JOIN main_games USING (user_id)
WINDOW board AS (ORDER BY total_viewers DESC)
