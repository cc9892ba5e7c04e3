SELECT feed, count(*) AS files, sum(record_count)::BIGINT AS records
FROM ${extract_and_land_snapshots}
GROUP BY feed
