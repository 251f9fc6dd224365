-- The detail table read back from its per-day JSON export.
SELECT *, CAST(timezone('UTC', load_date) AS DATE) AS export_date FROM raw_detail
