-- The uploads into a feed's folder; elements is null where the content is no valid JSON.
SELECT file_path, string_split(file_path, '/')[-2] AS feed, landed_at, coalesce(strlen(content), 0) AS file_bytes,
       CASE WHEN json_valid(content) THEN json_array_length(content)::BIGINT END AS elements
FROM landed_files
WHERE feed IN ('streams', 'users', 'games')
