WITH slots AS (
    SELECT DISTINCT split_part(file_path, '/', 1) AS collector, time_bucket(INTERVAL 15 MINUTE, ${path_time}) AS slot
    FROM raw_streams
    WHERE regexp_full_match(file_path, '[^/]+/streams/streams_\d{8}_\d{6}\.json') AND slot IS NOT NULL
)
SELECT *, date_diff('minute', gap_start, gap_end) // 15 AS missed_pulls
FROM (
    SELECT collector, lag(slot) OVER (PARTITION BY collector ORDER BY slot) + INTERVAL 15 MINUTE AS gap_start,
           slot AS gap_end
    FROM slots
)
WHERE gap_start < gap_end
