-- Every logged advert with its first and last logged day.
SELECT finnkode AS listing_id, min(CAST(timezone('UTC', load_date) AS DATE)) AS first_logged, max(CAST(timezone('UTC', load_date) AS DATE)) AS last_logged
FROM ingest_log GROUP BY finnkode
