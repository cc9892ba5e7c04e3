SELECT file_path, feed, landed_at, ${path_time} AS extracted_at,
       CASE WHEN elements IS NULL THEN 'rejected' ELSE 'loaded' END AS status, elements AS record_count
FROM ${feed_uploads}
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY landed_at) = 1
