-- Rows, distinct adverts and tombstones per landing table and UTC day.
SELECT 'raw_header' AS table_name, CAST(timezone('UTC', load_date) AS DATE) AS load_date, count(*) AS row_count, count(DISTINCT finnkode) AS listings, CAST(NULL AS BIGINT) AS tombstones FROM raw_header GROUP BY 2
UNION ALL
SELECT 'raw_detail' AS table_name, CAST(timezone('UTC', load_date) AS DATE) AS load_date, count(*) AS row_count, count(DISTINCT finnkode) AS listings, count(*) FILTER (WHERE deleted) AS tombstones FROM raw_detail GROUP BY 2
UNION ALL
SELECT 'ingest_log' AS table_name, CAST(timezone('UTC', load_date) AS DATE) AS load_date, count(*) AS row_count, count(DISTINCT finnkode) AS listings, CAST(NULL AS BIGINT) AS tombstones FROM ingest_log GROUP BY 2
