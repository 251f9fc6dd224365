-- Exact median and 90th percentile of days on offer of unsold adverts, by location and five-year band of model years.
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
  SELECT arg_max_null(location, load_date) AS location, arg_max_null(year, load_date) AS year, arg_max_null(sold, load_date) AS sold,
         min(load_date) AS first, max(load_date) AS latest, (SELECT max(load_date) FROM daily) AS last_day
  FROM daily GROUP BY listing_id
), sorted AS (
  SELECT location, year - year % 5 AS year_from, list_sort(list(CAST(last_day - first AS INTEGER))) AS days, count(*) AS n
  FROM offers WHERE NOT sold AND last_day - latest <= 7 GROUP BY ALL
)
SELECT location, year_from, n AS unsold_listings, days[(n + 1) // 2] AS median_days, days[(9 * n + 9) // 10] AS p90_days
FROM sorted
