WITH table_rows AS (
    SELECT 'fact_history' AS source_table, snapshot_timestamp::DATE AS record_date, [user_id] AS accounts,
        false AS is_unchecked
    FROM fact_history
    UNION ALL
    SELECT name, loaded_at::DATE, CASE WHEN json_valid(raw_json) THEN if(
            name = 'raw_users', json_extract_string(raw_json, '$[*].id'), json_extract_string(raw_json, '$[*].user_id')
        ).list_resize(json_array_length(raw_json)::BIGINT) END,
        CASE WHEN json_valid(raw_json) THEN json_type(raw_json) <> 'ARRAY' ELSE raw_json IS NOT NULL END
    FROM (SELECT 'raw_streams' AS name, * FROM raw_streams UNION ALL SELECT 'raw_users', * FROM raw_users)
), numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no FROM table_rows
), records AS (
    SELECT source_table, record_date, row_no, unnest(accounts) AS account FROM numbered
), judged AS (
    SELECT *, account IS NOT NULL AND account NOT IN (SELECT user_id FROM user_directory) AS is_erased FROM records
)
SELECT source_table, record_date, count(*) FILTER (is_erased) AS erased_records,
    count(*) FILTER (NOT is_erased) AS kept_records, count(DISTINCT account) FILTER (is_erased) AS erased_accounts,
    count(DISTINCT row_no) FILTER (is_erased) AS changed_rows, count(*) FILTER (is_unchecked) AS unchecked_rows
FROM (FROM numbered UNION ALL BY NAME FROM judged)
GROUP BY ALL
