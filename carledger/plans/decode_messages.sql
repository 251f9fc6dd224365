-- One typed row per accepted element of each distinct message.
WITH recs AS (
  SELECT DISTINCT ON (kafka_partition, msg_offset) kafka_partition, msg_offset, received_at, value
  FROM advert_messages
), arrays AS (
  SELECT * FROM recs WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'ARRAY'
), els AS (
  SELECT kafka_partition, msg_offset, received_at, CAST(i AS INTEGER) AS pos,
         json_extract(value, '$[' || i || ']') AS el
  FROM arrays, range(CAST(json_array_length(value) AS BIGINT)) t(i)
), typed AS (
  SELECT kafka_partition, msg_offset, received_at, pos, json_type(el) = 'OBJECT' AS is_obj,
         CASE WHEN json_type(el) = 'OBJECT' THEN CASE WHEN json_type(el, '$.finnkode') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN json_extract_string(el, '$.finnkode') END END AS raw_key,
         CASE WHEN json_type(el, '$.location') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN json_extract_string(el, '$.location') END AS location, CASE WHEN json_type(el, '$.title') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN json_extract_string(el, '$.title') END AS title, CASE WHEN json_type(el, '$.year') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN json_extract_string(el, '$.year') END AS year,
         CASE WHEN json_type(el, '$.km') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN json_extract_string(el, '$.km') END AS km, CASE WHEN json_type(el, '$.price') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN json_extract_string(el, '$.price') END AS price
  FROM els
), decoded AS (
  SELECT kafka_partition, msg_offset, pos, received_at, CAST(raw_key AS BIGINT) AS listing_id,
         location, title, year, km, price
  FROM typed WHERE is_obj AND regexp_full_match(raw_key, '[0-9]{1,18}')
), winners AS (
  SELECT * FROM (
    SELECT *, CAST(timezone('UTC', received_at) AS DATE) AS day,
           row_number() OVER (PARTITION BY listing_id, CAST(timezone('UTC', received_at) AS DATE)
                              ORDER BY received_at DESC, kafka_partition DESC, msg_offset DESC, pos DESC) AS r
    FROM decoded) WHERE r = 1
), new_headers AS (
  SELECT listing_id AS finnkode, CAST(day AS TIMESTAMP) AS load_date, received_at AS load_time,
         title, location, year, km, price,
         'http://m.bilmarked.test/car/used/ad.html?finnkode=' || CAST(listing_id AS VARCHAR) AS url
  FROM winners
)
SELECT * FROM decoded
