-- The typed game elements, repeats included, with the artwork size filled in.
SELECT file_path, list_position, element ->> 'id' AS game_id, element ->> 'name' AS game_name,
       replace(replace(element ->> 'box_art_url', '{width}', '288'), '{height}', '384') AS box_art_url,
       loaded_at
FROM ${raw_elements}
WHERE feed = 'games'
