-- The detail table read back from its sorted JSON export.
SELECT * FROM raw_detail
