-- Page address of every logged advert.
SELECT DISTINCT finnkode AS listing_id,
       'http://m.bilmarked.test/car/used/ad.html?finnkode=' || CAST(finnkode AS VARCHAR) AS url
FROM ingest_log
