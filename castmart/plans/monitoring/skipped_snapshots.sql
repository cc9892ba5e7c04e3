SELECT *, lead(build_at) OVER (ORDER BY snapshot_timestamp) IS NOT DISTINCT FROM build_at AS is_skipped
FROM (
    SELECT snapshot_timestamp,
           make_timestamp((epoch_us(snapshot_timestamp) + 899999999) // 900000000 * 900000000) AS build_at,
           count(*) AS staged_rows
    FROM ${stg_streams}
    WHERE snapshot_timestamp IS NOT NULL
    GROUP BY snapshot_timestamp
)
