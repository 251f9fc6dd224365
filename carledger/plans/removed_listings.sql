-- First day of the closing run of tombstones of each advert, and the days since it was first seen.
WITH daily AS (
  SELECT finnkode, CAST(timezone('UTC', load_date) AS DATE) AS day,
         first(deleted ORDER BY load_time DESC, deleted) AS gone
  FROM raw_detail GROUP BY ALL
), live AS (
  SELECT finnkode, max(day) AS last_live FROM daily WHERE NOT gone GROUP BY finnkode
), removed AS (
  SELECT finnkode, min(day) AS removed
  FROM daily LEFT JOIN live USING (finnkode)
  WHERE last_live IS NULL OR day > last_live GROUP BY finnkode
), seen AS (
  SELECT finnkode, CAST(timezone('UTC', min(load_date)) AS DATE) AS first_day
  FROM (SELECT finnkode, load_date FROM raw_header UNION ALL SELECT finnkode, load_date FROM raw_detail)
  GROUP BY finnkode
)
SELECT finnkode AS listing_id, strftime(first_day, '%Y-%m-%d') AS load_date_first, removed IS NOT NULL AS deleted,
       coalesce(strftime(removed, '%Y-%m-%d'), '1900-01-01') AS deleted_date,
       CAST(coalesce(removed - first_day, -1) AS INTEGER) AS lead_time_deleted
FROM (SELECT DISTINCT finnkode FROM daily) JOIN seen USING (finnkode) LEFT JOIN removed USING (finnkode)
