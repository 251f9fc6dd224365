-- Newest loaded day within 2026-04-25..2026-05-02, else 2016-07-01.
SELECT 'raw_header' AS table_name, coalesce(max(CAST(timezone('UTC', load_date) AS DATE)) FILTER (WHERE CAST(timezone('UTC', load_date) AS DATE) BETWEEN DATE '2026-04-25' AND DATE '2026-05-02'), DATE '2016-07-01') AS latest_day FROM raw_header
UNION ALL
SELECT 'raw_detail' AS table_name, coalesce(max(CAST(timezone('UTC', load_date) AS DATE)) FILTER (WHERE CAST(timezone('UTC', load_date) AS DATE) BETWEEN DATE '2026-04-25' AND DATE '2026-05-02'), DATE '2016-07-01') AS latest_day FROM raw_detail
UNION ALL
SELECT 'ingest_log' AS table_name, coalesce(max(CAST(timezone('UTC', load_date) AS DATE)) FILTER (WHERE CAST(timezone('UTC', load_date) AS DATE) BETWEEN DATE '2026-04-25' AND DATE '2026-05-02'), DATE '2016-07-01') AS latest_day FROM ingest_log
