-- Advert key read from the finnkode parameter of every distinct stored address.
WITH urls AS (
  SELECT url FROM raw_header WHERE url IS NOT NULL
  UNION
  SELECT url FROM raw_detail WHERE url IS NOT NULL
), params AS (
  SELECT url, regexp_extract(replace(url, '"', ''), '[?&]finnkode=([^&#]*)', 1) AS v,
         regexp_matches(replace(url, '"', ''), '[?&]finnkode=') AS has_param
  FROM urls
)
SELECT url, CASE WHEN has_param AND regexp_full_match(v, '[0-9]{1,18}') THEN CAST(v AS BIGINT) END AS listing_id
FROM params
