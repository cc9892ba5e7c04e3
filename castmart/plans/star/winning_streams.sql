-- The element that wins each stream and snapshot, with its origin and tags.
SELECT *
FROM ${stream_elements}
QUALIFY row_number() OVER (PARTITION BY stream_id, snapshot_timestamp ORDER BY file_path DESC, list_position DESC) = 1
