-- For adverts that sold: price cuts up to the first sold day, their total, and its share of the first price.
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
), priced AS (
  SELECT listing_id, load_date, price,
         lag(price) OVER (PARTITION BY listing_id ORDER BY load_date) AS prev_price
  FROM daily WHERE NOT sold AND price IS NOT NULL
), cuts AS (
  SELECT listing_id, load_date AS cut_date, price - prev_price AS price_change FROM priced
  WHERE prev_price IS NOT NULL AND price < prev_price
), sales AS (
  SELECT listing_id, min(load_date) FILTER (WHERE sold) AS sold_date,
         CAST(date_diff('day', min(load_date), min(load_date) FILTER (WHERE sold)) AS INTEGER) AS lead_time_sold,
         arg_min_null(price, load_date) FILTER (WHERE NOT sold) AS price_first
  FROM daily GROUP BY listing_id HAVING min(load_date) FILTER (WHERE sold) IS NOT NULL
)
SELECT s.listing_id, s.sold_date, s.lead_time_sold,
       count(c.cut_date) FILTER (WHERE c.cut_date <= s.sold_date) AS cuts_before_sale,
       CAST(coalesce(sum(-c.price_change) FILTER (WHERE c.cut_date <= s.sold_date), 0) AS BIGINT) AS total_cut,
       CAST(coalesce(sum(-c.price_change) FILTER (WHERE c.cut_date <= s.sold_date), 0) AS DOUBLE) / s.price_first AS cut_share
FROM sales s LEFT JOIN cuts c ON c.listing_id = s.listing_id
GROUP BY s.listing_id, s.sold_date, s.lead_time_sold, s.price_first
