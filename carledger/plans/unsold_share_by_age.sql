-- Share of adverts still unsold after each number of days, by five-year band of model years.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY finnkode, CAST(timezone('UTC', load_date) AS DATE) ORDER BY load_time DESC, title DESC NULLS LAST, location DESC NULLS LAST, year DESC NULLS LAST, km DESC NULLS LAST, price DESC NULLS LAST, url DESC NULLS LAST) AS rn
  FROM raw_header
), dedup AS (
  SELECT finnkode, load_date, load_time, title, location, year, km, price, url FROM ranked WHERE rn = 1
), daily AS (
  SELECT finnkode AS listing_id, CAST(timezone('UTC', load_date) AS DATE) AS load_date, load_time,
       replace(title, '|', '') AS title, location,
       CASE WHEN regexp_full_match(replace(year, '"', ''), '[0-9]+') THEN TRY_CAST(replace(year, '"', '') AS INTEGER) END AS year,
       CASE WHEN regexp_full_match(replace(replace(replace(regexp_replace(km, '[^\x00-\x7F]', '', 'g'), ' ', ''), 'km', ''), '"', ''), '[0-9]+') THEN TRY_CAST(replace(replace(replace(regexp_replace(km, '[^\x00-\x7F]', '', 'g'), ' ', ''), 'km', ''), '"', '') AS INTEGER) END AS km,
       CASE WHEN price = 'Solgt' THEN NULL ELSE CASE WHEN regexp_full_match(replace(replace(regexp_replace(replace(price, ',-', ''), '[^\x00-\x7F]', '', 'g'), ' ', ''), '"', ''), '[0-9]+') THEN TRY_CAST(replace(replace(regexp_replace(replace(price, ',-', ''), '[^\x00-\x7F]', '', 'g'), ' ', ''), '"', '') AS INTEGER) END END AS price,
       coalesce(price = 'Solgt', false) AS sold,
       replace(url, '"', '') AS url
  FROM dedup
), offers AS (
  SELECT arg_max_null(year, load_date) AS year, min(load_date) FILTER (WHERE sold) AS sold_date,
         CAST(coalesce(sold_date, max(load_date)) - min(load_date) AS INTEGER) AS days
  FROM daily GROUP BY listing_id
), counts AS (
  SELECT year - year % 5 AS year_from, days, count(*) AS n, count(sold_date) AS sold_listings FROM offers GROUP BY ALL
), risk AS (
  SELECT *, CAST(sum(n) OVER (PARTITION BY year_from ORDER BY days DESC) AS BIGINT) AS at_risk FROM counts
)
SELECT year_from, days, at_risk, sold_listings,
       product(1 - sold_listings / at_risk) OVER (PARTITION BY year_from ORDER BY days) AS unsold_share
FROM risk WHERE sold_listings > 0
