-- Last write per advert and UTC day of load_date.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY finnkode, CAST(timezone('UTC', load_date) AS DATE) ORDER BY load_time DESC, title DESC NULLS LAST, location DESC NULLS LAST, year DESC NULLS LAST, km DESC NULLS LAST, price DESC NULLS LAST, url DESC NULLS LAST) AS rn
  FROM raw_header
), dedup AS (
  SELECT finnkode, load_date, load_time, title, location, year, km, price, url FROM ranked WHERE rn = 1
)
SELECT * FROM dedup
