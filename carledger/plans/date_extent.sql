-- First day, last day and span of each landing table.
SELECT 'raw_header' AS table_name, min(CAST(timezone('UTC', load_date) AS DATE)) AS first_day, max(CAST(timezone('UTC', load_date) AS DATE)) AS last_day, CAST(date_diff('day', min(CAST(timezone('UTC', load_date) AS DATE)), max(CAST(timezone('UTC', load_date) AS DATE))) + 1 AS INTEGER) AS days FROM raw_header
UNION ALL
SELECT 'raw_detail' AS table_name, min(CAST(timezone('UTC', load_date) AS DATE)) AS first_day, max(CAST(timezone('UTC', load_date) AS DATE)) AS last_day, CAST(date_diff('day', min(CAST(timezone('UTC', load_date) AS DATE)), max(CAST(timezone('UTC', load_date) AS DATE))) + 1 AS INTEGER) AS days FROM raw_detail
UNION ALL
SELECT 'ingest_log' AS table_name, min(CAST(timezone('UTC', load_date) AS DATE)) AS first_day, max(CAST(timezone('UTC', load_date) AS DATE)) AS last_day, CAST(date_diff('day', min(CAST(timezone('UTC', load_date) AS DATE)), max(CAST(timezone('UTC', load_date) AS DATE))) + 1 AS INTEGER) AS days FROM ingest_log
