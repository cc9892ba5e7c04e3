WITH tagged AS (
    SELECT *, list_distinct([nullif(tag ->> '$', '') FOR tag IN tags IF json_type(tag) = 'VARCHAR']) AS labels
    FROM ${winning_streams}
    WHERE stream_id IS NOT NULL AND snapshot_timestamp IS NOT NULL
)
SELECT snapshot_timestamp::DATE AS snapshot_date, tag, is_mature, count(*) AS snapshot_count,
       count(DISTINCT stream_id) AS unique_streams, coalesce(sum(viewer_count), 0)::BIGINT AS total_viewers
FROM (SELECT *, unnest(CASE WHEN len(labels) > 0 THEN labels ELSE [NULL] END) AS tag FROM tagged)
GROUP BY snapshot_date, tag, is_mature
