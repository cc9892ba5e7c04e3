-- The stream elements of all pulls that didn't fail.
SELECT collector, pulled_at, list_position, element ->> 'id' AS stream_id, element ->> 'user_id' AS user_id,
       element ->> 'game_id' AS game_id, try_cast(element ->> 'viewer_count' AS BIGINT) AS viewer_count
FROM (
    SELECT collector, pulled_at, unnest(range(len(elements))) AS list_position, unnest(elements) AS element
    FROM ${walked_pulls}
    WHERE outcome <> 'failed'
)
