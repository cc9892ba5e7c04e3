WITH
usage AS (
    SELECT game_id, term, count(DISTINCT stream_id) AS streams
    FROM (
        SELECT game_id, stream_id, unnest(regexp_extract_all(lower(stream_title), '[\p{L}\p{M}\p{N}]+')) AS term
        FROM fact_history
        WHERE stream_id IS NOT NULL AND game_id <> ''
    )
    GROUP BY game_id, term
),
scored AS (
    SELECT *, streams * ln((SELECT count(DISTINCT game_id) FROM usage) / count(*) OVER (PARTITION BY term)) AS score
    FROM usage
)
SELECT game_id, (row_number() OVER (PARTITION BY game_id ORDER BY round(score, 6) DESC, term))::INTEGER AS place,
       term, streams, score
FROM scored
QUALIFY place <= 10
