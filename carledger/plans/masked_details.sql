-- Logged advert-days whose as-of details are a tombstone hiding older good details.
WITH dranked AS (
  SELECT *, row_number() OVER (PARTITION BY finnkode, CAST(timezone('UTC', load_date) AS DATE) ORDER BY load_time DESC, deleted DESC NULLS LAST, properties DESC NULLS LAST, equipment DESC NULLS LAST, information DESC NULLS LAST, url DESC NULLS LAST) AS rn
  FROM raw_detail
), ddedup AS (
  SELECT finnkode AS listing_id, CAST(timezone('UTC', load_date) AS DATE) AS detail_date, load_time AS detail_load_time, deleted
  FROM dranked WHERE rn = 1
), pairs AS (SELECT DISTINCT finnkode AS listing_id, CAST(timezone('UTC', load_date) AS DATE) AS log_date FROM ingest_log), matched AS (
  SELECT p.listing_id, p.log_date, d.detail_date AS tombstone_date, d.deleted
  FROM pairs p ASOF JOIN ddedup d ON p.listing_id = d.listing_id AND p.log_date >= d.detail_date
), live AS (
  SELECT DISTINCT finnkode AS listing_id, CAST(timezone('UTC', load_date) AS DATE) AS live_date FROM raw_detail WHERE NOT deleted
)
SELECT a.listing_id, a.log_date, a.tombstone_date, max(l.live_date) AS live_date
FROM matched a JOIN live l ON l.listing_id = a.listing_id AND l.live_date < a.tombstone_date
WHERE a.deleted
GROUP BY a.listing_id, a.log_date, a.tombstone_date
