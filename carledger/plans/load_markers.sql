-- Progress markers after a batch run for 2026-05-02: snapshot and summary markers moved to that day.
SELECT table_name, load_date FROM load_marker WHERE table_name NOT IN ('listing_daily', 'listing_summary')
UNION ALL SELECT 'listing_daily', CAST(TIMESTAMP '2026-05-02' AS TIMESTAMPTZ)
UNION ALL SELECT 'listing_summary', CAST(TIMESTAMP '2026-05-02' AS TIMESTAMPTZ)
