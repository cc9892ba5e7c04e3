-- The time stamped at the end of file_path; null if there is none or it is impossible.
try_strptime(regexp_extract(file_path, '_(\d{8}_\d{6})\.json$', 1), '%Y%m%d_%H%M%S')
