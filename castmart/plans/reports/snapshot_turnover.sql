WITH
used AS (
    SELECT stream_id, snapshot_timestamp AS seen_at, coalesce(viewer_count, 0) AS viewers
    FROM fact_history
    WHERE stream_id IS NOT NULL
),
steps AS (
    SELECT seen_at AS snapshot_timestamp, lag(seen_at) OVER (ORDER BY seen_at) AS previous_timestamp
    FROM (SELECT DISTINCT seen_at FROM used)
    QUALIFY previous_timestamp IS NOT NULL
),
present AS (SELECT steps.*, stream_id, viewers AS later FROM steps JOIN used ON seen_at = snapshot_timestamp),
past AS (SELECT steps.*, stream_id, viewers AS earlier FROM steps JOIN used ON seen_at = previous_timestamp)
SELECT snapshot_timestamp, previous_timestamp, count(*) - count(earlier) AS entered_streams,
       count(*) - count(later) AS left_streams, count(later - earlier) AS stayed_streams,
       coalesce(sum(later) FILTER (earlier IS NULL), 0)::BIGINT AS entered_viewers,
       coalesce(sum(earlier) FILTER (later IS NULL), 0)::BIGINT AS left_viewers,
       coalesce(sum(later - earlier), 0)::BIGINT AS stayed_change
FROM present
FULL JOIN past USING (snapshot_timestamp, previous_timestamp, stream_id)
GROUP BY snapshot_timestamp, previous_timestamp
