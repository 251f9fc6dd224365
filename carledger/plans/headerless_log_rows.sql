-- Logged advert-days with no header that day, and the latest earlier header day.
WITH hd AS (SELECT DISTINCT finnkode AS listing_id, CAST(timezone('UTC', load_date) AS DATE) AS header_date FROM raw_header),
pairs AS (SELECT DISTINCT finnkode AS listing_id, CAST(timezone('UTC', load_date) AS DATE) AS log_date FROM ingest_log)
SELECT p.listing_id, p.log_date,
       (SELECT max(h.header_date) FROM hd h WHERE h.listing_id = p.listing_id AND h.header_date < p.log_date) AS header_date
FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM hd h WHERE h.listing_id = p.listing_id AND h.header_date = p.log_date)
