-- Logged adverts that have no header row on any day.
SELECT finnkode AS listing_id, min(CAST(timezone('UTC', load_date) AS DATE)) AS first_logged, max(CAST(timezone('UTC', load_date) AS DATE)) AS last_logged,
       count(*) AS log_rows
FROM ingest_log WHERE finnkode NOT IN (SELECT finnkode FROM raw_header WHERE finnkode IS NOT NULL)
GROUP BY finnkode
