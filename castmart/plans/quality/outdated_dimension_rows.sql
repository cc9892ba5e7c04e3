WITH compared AS (
    SELECT 'dim_streamers' AS dimension, s.user_id AS record_id, d.user_id IS NULL AS is_gone, s.loaded_at,
           concat_ws(',', CASE WHEN s.user_login IS DISTINCT FROM d.login THEN 'user_login' END,
                     CASE WHEN s.display_name IS DISTINCT FROM d.display_name THEN 'display_name' END,
                     CASE WHEN s.description IS DISTINCT FROM d.description THEN 'description' END,
                     CASE WHEN s.profile_image_url IS DISTINCT FROM d.profile_image_url THEN 'profile_image_url' END
           ) AS changes
    FROM ${stg_users} s LEFT JOIN user_directory d ON s.user_id = d.user_id
    UNION ALL
    SELECT 'dim_games', s.game_id, c.game_id IS NULL, s.loaded_at,
           concat_ws(',', CASE WHEN s.game_name IS DISTINCT FROM c.game_name THEN 'game_name' END,
                     CASE WHEN s.box_art_url IS DISTINCT FROM
                               replace(replace(c.box_art_url, '{width}', '288'), '{height}', '384')
                          THEN 'box_art_url' END)
    FROM ${stg_games} s LEFT JOIN game_catalog c ON s.game_id = c.game_id
)
SELECT dimension, record_id, CASE WHEN is_gone THEN 'gone' ELSE 'changed' END AS problem,
       CASE WHEN NOT is_gone THEN changes END AS changed_columns, loaded_at
FROM compared
WHERE record_id IS NOT NULL AND (is_gone OR changes <> '')
