WITH files AS (
    SELECT feed, pulled_at::DATE AS pull_date,
           (epoch_us(min(loaded_at) FILTER (status = 'loaded')) - epoch_us(pulled_at))::DOUBLE AS lag_micros
    FROM (SELECT *, ${path_time} AS pulled_at FROM load_log)
    WHERE pulled_at IS NOT NULL
    GROUP BY feed, file_path, pulled_at
)
SELECT feed, pull_date, count(*) AS files, count(*) - count(lag_micros) AS never_loaded,
       count(*) FILTER (lag_micros > 900e6) AS late_files,
       median(lag_micros) / 1e6 AS median_lag_seconds, max(lag_micros) / 1e6 AS max_lag_seconds
FROM files
GROUP BY feed, pull_date
