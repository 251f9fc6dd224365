-- Adverts logged on 2026-04-10 with their number of log rows that day.
SELECT finnkode AS listing_id, DATE '2026-04-10' AS load_date, count(*) AS log_rows
FROM ingest_log WHERE CAST(timezone('UTC', load_date) AS DATE) = DATE '2026-04-10'
GROUP BY finnkode
