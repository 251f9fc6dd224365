-- Latest successful fetch attempt per address and UTC day.
SELECT url, load_date, fetched_at, html FROM (
  SELECT url, CAST(timezone('UTC', fetched_at) AS DATE) AS load_date, fetched_at, html,
         row_number() OVER (PARTITION BY url, CAST(timezone('UTC', fetched_at) AS DATE) ORDER BY fetched_at DESC, html DESC) AS r
  FROM fetched_pages WHERE html IS NOT NULL)
WHERE r = 1
