-- Calendar days from the listing_daily marker (or the first logged day) through 2026-05-02.
WITH s AS (
  SELECT coalesce((SELECT CAST(timezone('UTC', load_date) AS DATE) FROM load_marker WHERE table_name = 'listing_daily'),
                  (SELECT min(CAST(timezone('UTC', load_date) AS DATE)) FROM ingest_log)) AS s
)
SELECT CAST(d AS DATE) AS load_date
FROM s, generate_series(CAST(s.s AS TIMESTAMP), TIMESTAMP '2026-05-02', INTERVAL 1 DAY) g(d)
