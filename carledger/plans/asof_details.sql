-- Each logged advert-day matched to the newest daily details on or before it, tombstones included.
WITH dranked AS (
  SELECT *, row_number() OVER (PARTITION BY finnkode, CAST(timezone('UTC', load_date) AS DATE) ORDER BY load_time DESC, deleted DESC NULLS LAST, properties DESC NULLS LAST, equipment DESC NULLS LAST, information DESC NULLS LAST, url DESC NULLS LAST) AS rn
  FROM raw_detail
), ddedup AS (
  SELECT finnkode AS listing_id, CAST(timezone('UTC', load_date) AS DATE) AS detail_date, load_time AS detail_load_time, deleted
  FROM dranked WHERE rn = 1
), pairs AS (SELECT DISTINCT finnkode AS listing_id, CAST(timezone('UTC', load_date) AS DATE) AS log_date FROM ingest_log)
SELECT p.listing_id, p.log_date, d.detail_date, d.detail_load_time, d.deleted
FROM pairs p ASOF LEFT JOIN ddedup d ON p.listing_id = d.listing_id AND p.log_date >= d.detail_date
