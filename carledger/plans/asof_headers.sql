-- Each logged advert-day matched to the newest daily header on or before it.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY finnkode, CAST(timezone('UTC', load_date) AS DATE) ORDER BY load_time DESC, title DESC NULLS LAST, location DESC NULLS LAST, year DESC NULLS LAST, km DESC NULLS LAST, price DESC NULLS LAST, url DESC NULLS LAST) AS rn
  FROM raw_header
), dedup AS (
  SELECT finnkode, load_date, load_time, title, location, year, km, price, url FROM ranked WHERE rn = 1
), h AS (
  SELECT finnkode AS listing_id, CAST(timezone('UTC', load_date) AS DATE) AS header_date, load_time AS header_load_time FROM dedup
), pairs AS (SELECT DISTINCT finnkode AS listing_id, CAST(timezone('UTC', load_date) AS DATE) AS log_date FROM ingest_log)
SELECT p.listing_id, p.log_date, h.header_date, h.header_load_time
FROM pairs p ASOF JOIN h ON p.listing_id = h.listing_id AND p.log_date >= h.header_date
