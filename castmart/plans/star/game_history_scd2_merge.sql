WITH
observations AS (
    SELECT *, to_json([game_name, box_art_url])::VARCHAR AS tracked
    FROM (SELECT *, ${path_time} AS pulled_at FROM ${game_elements})
    WHERE game_id IS NOT NULL AND pulled_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY game_id, pulled_at ORDER BY loaded_at DESC NULLS FIRST, file_path DESC, list_position DESC
    ) = 1
),
openings AS (
    SELECT *
    FROM observations
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY game_id ORDER BY pulled_at)
)
SELECT game_id, pulled_at AS valid_from, lead(pulled_at) OVER versions AS valid_to, game_name, box_art_url,
       lead(pulled_at) OVER versions IS NULL AS is_current
FROM openings
WINDOW versions AS (PARTITION BY game_id ORDER BY pulled_at)
