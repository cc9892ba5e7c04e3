SELECT collector, pulled_at, feed,
       collector || '/' || feed || '/' || feed || strftime(pulled_at, '_%Y%m%d_%H%M%S.json') AS file_path, record_count
FROM (
    SELECT collector, pulled_at, unnest(['streams', 'users', 'games']) AS feed, unnest(counts) AS record_count
    FROM (
        SELECT collector, pulled_at,
               [count(*) FILTER (feed = 'streams'), count(*) FILTER (feed = 'users'), count(*) FILTER (feed = 'games')]
                   AS counts
        FROM ${extracted_records}
        GROUP BY collector, pulled_at
    )
)
