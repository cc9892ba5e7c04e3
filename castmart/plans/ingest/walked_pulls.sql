-- Each pull after following its pages one by one: outcome, pages read and the elements held.
WITH RECURSIVE
good_pages AS (
    SELECT collector, pulled_at, page_no, json_extract(page, '$.data[*]') AS elements,
           coalesce(page ->> '$.pagination.cursor', '') <> '' AS has_cursor
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS page FROM stream_pages)
    WHERE http_status <= 399 AND json_type(page) = 'OBJECT'
),
walk AS (
    SELECT DISTINCT collector, pulled_at, 0 AS pages_read, []::JSON[] AS elements, true AS has_cursor FROM stream_pages
    UNION ALL
    SELECT w.collector, w.pulled_at, w.pages_read + 1, w.elements || p.elements, p.has_cursor
    FROM walk w
    JOIN good_pages p ON p.collector = w.collector AND p.pulled_at = w.pulled_at AND p.page_no = w.pages_read
    WHERE w.has_cursor AND len(w.elements) < 1000 AND w.pages_read < 10
)
SELECT collector, pulled_at, pages_read, elements,
       CASE WHEN NOT has_cursor THEN 'no_cursor' WHEN len(elements) >= 1000 THEN 'row_cap'
            WHEN pages_read = 10 THEN 'page_cap' ELSE 'failed' END AS outcome
FROM walk
QUALIFY pages_read = max(pages_read) OVER (PARTITION BY collector, pulled_at)
