-- Header values present as text that cleaning cannot turn into a number.
WITH c AS (
  SELECT finnkode, year AS raw_year, km AS raw_km, price AS raw_price,
         CASE WHEN regexp_full_match(replace(year, '"', ''), '[0-9]+') THEN TRY_CAST(replace(year, '"', '') AS INTEGER) END AS year, CASE WHEN regexp_full_match(replace(replace(replace(regexp_replace(km, '[^\x00-\x7F]', '', 'g'), ' ', ''), 'km', ''), '"', ''), '[0-9]+') THEN TRY_CAST(replace(replace(replace(regexp_replace(km, '[^\x00-\x7F]', '', 'g'), ' ', ''), 'km', ''), '"', '') AS INTEGER) END AS km, CASE WHEN price = 'Solgt' THEN NULL ELSE CASE WHEN regexp_full_match(replace(replace(regexp_replace(replace(price, ',-', ''), '[^\x00-\x7F]', '', 'g'), ' ', ''), '"', ''), '[0-9]+') THEN TRY_CAST(replace(replace(regexp_replace(replace(price, ',-', ''), '[^\x00-\x7F]', '', 'g'), ' ', ''), '"', '') AS INTEGER) END END AS price, coalesce(price = 'Solgt', false) AS sold
  FROM raw_header
), f AS (
  SELECT 'year' AS field, raw_year AS raw_value, finnkode FROM c WHERE raw_year IS NOT NULL AND year IS NULL
  UNION ALL
  SELECT 'km', raw_km, finnkode FROM c WHERE raw_km IS NOT NULL AND km IS NULL
  UNION ALL
  SELECT 'price', raw_price, finnkode FROM c WHERE raw_price IS NOT NULL AND NOT sold AND price IS NULL
)
SELECT field, raw_value, count(*) AS row_count, count(DISTINCT finnkode) AS listings
FROM f GROUP BY field, raw_value
