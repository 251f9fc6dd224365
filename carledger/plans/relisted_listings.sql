-- Adverts marked sold that later came back with an asking price.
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
), sold_with_return AS (
  SELECT s.listing_id, s.load_date AS sold_date,
         (SELECT min(u.load_date) FROM daily u WHERE u.listing_id = s.listing_id AND NOT u.sold
            AND u.load_date > s.load_date) AS relisted_date
  FROM daily s WHERE s.sold
), first_sale AS (
  SELECT listing_id, min(sold_date) AS sold_date FROM sold_with_return
  WHERE relisted_date IS NOT NULL GROUP BY listing_id
)
SELECT f.listing_id, f.sold_date, r.relisted_date, d.price AS relisted_price,
       (SELECT arg_max(sold, load_date) FROM daily z WHERE z.listing_id = f.listing_id) AS sold_now
FROM first_sale f
JOIN sold_with_return r ON r.listing_id = f.listing_id AND r.sold_date = f.sold_date
JOIN daily d ON d.listing_id = f.listing_id AND d.load_date = r.relisted_date
