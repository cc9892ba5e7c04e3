SELECT feed, record_id, count(*) AS copies, count(DISTINCT (collector, pulled_at)) AS files,
       max(pulled_at) AS last_pulled_at
FROM ${extracted_records}
GROUP BY feed, record_id
