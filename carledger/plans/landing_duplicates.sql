-- Extra writes per advert-day and exact repeated rows per landing table and day.
SELECT * FROM (
SELECT 'raw_header' AS table_name, r.d AS load_date, r.n - r.pairs AS extra_rows, r.n - u.distinct_rows AS exact_repeats FROM (SELECT CAST(timezone('UTC', load_date) AS DATE) AS d, count(*) AS n, count(DISTINCT (finnkode, load_date)) AS pairs FROM raw_header GROUP BY 1) r JOIN (SELECT CAST(timezone('UTC', load_date) AS DATE) AS d, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM raw_header) GROUP BY 1) u ON r.d = u.d
UNION ALL
SELECT 'raw_detail' AS table_name, r.d AS load_date, r.n - r.pairs AS extra_rows, r.n - u.distinct_rows AS exact_repeats FROM (SELECT CAST(timezone('UTC', load_date) AS DATE) AS d, count(*) AS n, count(DISTINCT (finnkode, load_date)) AS pairs FROM raw_detail GROUP BY 1) r JOIN (SELECT CAST(timezone('UTC', load_date) AS DATE) AS d, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM raw_detail) GROUP BY 1) u ON r.d = u.d
UNION ALL
SELECT 'ingest_log' AS table_name, r.d AS load_date, r.n - r.pairs AS extra_rows, r.n - u.distinct_rows AS exact_repeats FROM (SELECT CAST(timezone('UTC', load_date) AS DATE) AS d, count(*) AS n, count(DISTINCT (finnkode, load_date)) AS pairs FROM ingest_log GROUP BY 1) r JOIN (SELECT CAST(timezone('UTC', load_date) AS DATE) AS d, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM ingest_log) GROUP BY 1) u ON r.d = u.d
) WHERE extra_rows > 0 OR exact_repeats > 0
