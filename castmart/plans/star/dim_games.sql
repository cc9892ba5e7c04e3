SELECT game_id, game_name, box_art_url FROM ${stg_games}
