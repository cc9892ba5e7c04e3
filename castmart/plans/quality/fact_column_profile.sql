WITH cells AS (
    SELECT snapshot_timestamp::DATE AS snapshot_date,
           unnest(['stream_id', 'user_id', 'game_id', 'stream_title', 'language']) AS column_name,
           unnest([stream_id, user_id, game_id, stream_title, language]) AS cell
    FROM fact_history
)
SELECT snapshot_date, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(*) FILTER (cell = '') AS empty_count, count(DISTINCT cell) AS distinct_count,
       max(copies) AS top_value_rows, max(length(cell))::INTEGER AS max_length
FROM (SELECT *, count(cell) OVER (PARTITION BY snapshot_date, column_name, cell) AS copies FROM cells)
GROUP BY snapshot_date, column_name
