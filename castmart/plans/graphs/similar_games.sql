WITH
members AS (
    SELECT *, count(*) OVER (PARTITION BY game_id) AS streamers
    FROM (SELECT DISTINCT game_id, user_id FROM fact_history WHERE user_id IS NOT NULL AND game_id <> '')
),
pairs AS (
    SELECT a.game_id, b.game_id AS other_game_id, count(*) AS shared_streamers,
           count(*) / (a.streamers + b.streamers - count(*)) AS jaccard
    FROM members a
    JOIN members b ON a.user_id = b.user_id AND a.game_id <> b.game_id
    GROUP BY a.game_id, b.game_id, a.streamers, b.streamers
)
SELECT game_id, (row_number() OVER (PARTITION BY game_id ORDER BY jaccard DESC, other_game_id))::INTEGER AS place,
       other_game_id, shared_streamers, jaccard
FROM pairs
QUALIFY place <= 5
