-- The header table read back from its JSON export.
SELECT * FROM raw_header
