-- Landing rows that break a structural rule, one row per row and problem.
SELECT 'raw_header' AS table_name, finnkode, load_date, load_time, 'date_not_midnight' AS problem FROM raw_header WHERE timezone('UTC', load_date) <> CAST(CAST(timezone('UTC', load_date) AS DATE) AS TIMESTAMP)
UNION ALL
SELECT 'raw_header', finnkode, load_date, load_time, 'time_before_day' FROM raw_header WHERE CAST(timezone('UTC', load_time) AS DATE) < CAST(timezone('UTC', load_date) AS DATE)
UNION ALL
SELECT 'raw_header', finnkode, load_date, load_time, 'late_write' FROM raw_header WHERE CAST(timezone('UTC', load_time) AS DATE) > CAST(timezone('UTC', load_date) AS DATE)
UNION ALL
SELECT 'raw_header', finnkode, load_date, load_time, 'url_mismatch' FROM raw_header WHERE url IS NOT NULL AND coalesce(regexp_extract(replace(url, '"', ''), '[?&]finnkode=([^&#]*)', 1) <> CAST(finnkode AS VARCHAR) OR NOT regexp_matches(replace(url, '"', ''), '[?&]finnkode='), true)
UNION ALL
SELECT 'raw_detail' AS table_name, finnkode, load_date, load_time, 'date_not_midnight' AS problem FROM raw_detail WHERE timezone('UTC', load_date) <> CAST(CAST(timezone('UTC', load_date) AS DATE) AS TIMESTAMP)
UNION ALL
SELECT 'raw_detail', finnkode, load_date, load_time, 'time_before_day' FROM raw_detail WHERE CAST(timezone('UTC', load_time) AS DATE) < CAST(timezone('UTC', load_date) AS DATE)
UNION ALL
SELECT 'raw_detail', finnkode, load_date, load_time, 'late_write' FROM raw_detail WHERE CAST(timezone('UTC', load_time) AS DATE) > CAST(timezone('UTC', load_date) AS DATE)
UNION ALL
SELECT 'raw_detail', finnkode, load_date, load_time, 'url_mismatch' FROM raw_detail WHERE url IS NOT NULL AND coalesce(regexp_extract(replace(url, '"', ''), '[?&]finnkode=([^&#]*)', 1) <> CAST(finnkode AS VARCHAR) OR NOT regexp_matches(replace(url, '"', ''), '[?&]finnkode='), true)
UNION ALL
SELECT 'ingest_log' AS table_name, finnkode, load_date, load_time, 'date_not_midnight' AS problem FROM ingest_log WHERE timezone('UTC', load_date) <> CAST(CAST(timezone('UTC', load_date) AS DATE) AS TIMESTAMP)
UNION ALL
SELECT 'ingest_log', finnkode, load_date, load_time, 'time_before_day' FROM ingest_log WHERE CAST(timezone('UTC', load_time) AS DATE) < CAST(timezone('UTC', load_date) AS DATE)
UNION ALL
SELECT 'ingest_log', finnkode, load_date, load_time, 'late_write' FROM ingest_log WHERE CAST(timezone('UTC', load_time) AS DATE) > CAST(timezone('UTC', load_date) AS DATE)
