SELECT collector, pulled_at, outcome, pages_read, len(elements) AS records,
       (SELECT count(DISTINCT element ->> 'id') FROM unnest(elements) AS listed(element)) AS distinct_streams
FROM ${walked_pulls}
