-- Each daily header matched to the newest non-deleted detail written no later than it.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY finnkode, CAST(timezone('UTC', load_date) AS DATE) ORDER BY load_time DESC, title DESC NULLS LAST, location DESC NULLS LAST, year DESC NULLS LAST, km DESC NULLS LAST, price DESC NULLS LAST, url DESC NULLS LAST) AS rn
  FROM raw_header
), dedup AS (
  SELECT finnkode, load_date, load_time, title, location, year, km, price, url FROM ranked WHERE rn = 1
), h AS (
  SELECT finnkode AS listing_id, CAST(timezone('UTC', load_date) AS DATE) AS load_date, load_time FROM dedup
), live AS (
  SELECT finnkode AS listing_id, load_time AS detail_load_time, max(CAST(timezone('UTC', load_date) AS DATE)) AS detail_date
  FROM raw_detail WHERE NOT deleted GROUP BY finnkode, load_time
)
SELECT h.listing_id, h.load_date, l.detail_date, l.detail_load_time, l.detail_load_time IS NULL AS deleted
FROM h ASOF LEFT JOIN live l ON h.listing_id = l.listing_id AND h.load_time >= l.detail_load_time
