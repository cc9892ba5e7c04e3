WITH
objects AS (
    SELECT *, count(*) OVER (PARTITION BY feed) AS feed_objects FROM ${raw_elements} WHERE json_type(element) = 'OBJECT'
),
fields AS (
    SELECT feed, loaded_at, feed_objects, field_name, lower(json_type(element, '/' || field_name)) AS stored_as
    FROM (SELECT *, unnest(json_keys(element)) AS field_name FROM objects)
)
SELECT feed, field_name,
       CASE WHEN stored_as = 'varchar' THEN 'string'
            WHEN stored_as IN ('boolean', 'array', 'object', 'null') THEN stored_as ELSE 'number' END AS json_type,
       count(*) AS records, count(*) / max(feed_objects) AS share,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM fields
GROUP BY ALL
