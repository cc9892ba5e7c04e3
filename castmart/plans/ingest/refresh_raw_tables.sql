SELECT file_path, feed, status, file_bytes, CASE WHEN status = 'loaded' THEN elements END AS record_count
FROM (
    SELECT *,
           CASE WHEN file_path IN (SELECT file_path FROM load_log WHERE status = 'loaded') THEN 'skipped'
                WHEN elements IS NULL THEN 'rejected' ELSE 'loaded' END AS status
    FROM ${feed_uploads}
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY landed_at DESC) = 1
)
