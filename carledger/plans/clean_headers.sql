-- Row-for-row cleaning of the header landing table.
SELECT finnkode AS listing_id, CAST(timezone('UTC', load_date) AS DATE) AS load_date, load_time,
       replace(title, '|', '') AS title, location,
       CASE WHEN regexp_full_match(replace(year, '"', ''), '[0-9]+') THEN TRY_CAST(replace(year, '"', '') AS INTEGER) END AS year,
       CASE WHEN regexp_full_match(replace(replace(replace(regexp_replace(km, '[^\x00-\x7F]', '', 'g'), ' ', ''), 'km', ''), '"', ''), '[0-9]+') THEN TRY_CAST(replace(replace(replace(regexp_replace(km, '[^\x00-\x7F]', '', 'g'), ' ', ''), 'km', ''), '"', '') AS INTEGER) END AS km,
       CASE WHEN price = 'Solgt' THEN NULL ELSE CASE WHEN regexp_full_match(replace(replace(regexp_replace(replace(price, ',-', ''), '[^\x00-\x7F]', '', 'g'), ' ', ''), '"', ''), '[0-9]+') THEN TRY_CAST(replace(replace(regexp_replace(replace(price, ',-', ''), '[^\x00-\x7F]', '', 'g'), ' ', ''), '"', '') AS INTEGER) END END AS price,
       coalesce(price = 'Solgt', false) AS sold,
       replace(url, '"', '') AS url
FROM raw_header
