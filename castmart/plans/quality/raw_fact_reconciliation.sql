WITH pairs AS (
    SELECT snapshot_timestamp, s.stream_id IS NOT NULL AS in_raw, f.stream_id IS NOT NULL AS in_fact,
           s.user_id IS NOT DISTINCT FROM f.user_id AND s.game_id IS NOT DISTINCT FROM f.game_id
               AND s.viewer_count IS NOT DISTINCT FROM f.viewer_count AS agree,
           coalesce(s.viewer_count, 0) - coalesce(f.viewer_count, 0) AS difference
    FROM ${stg_streams} s
    FULL JOIN fact_history f USING (stream_id, snapshot_timestamp)
    WHERE stream_id IS NOT NULL AND snapshot_timestamp IS NOT NULL
)
SELECT snapshot_timestamp, count(*) FILTER (in_raw AND in_fact AND agree) AS equal_rows,
       count(*) FILTER (in_raw AND in_fact AND NOT agree) AS differing_rows,
       count(*) FILTER (NOT in_fact) AS only_raw, count(*) FILTER (NOT in_raw) AS only_fact,
       sum(difference)::BIGINT AS viewer_difference
FROM pairs
GROUP BY snapshot_timestamp
