-- Every record of each topic partition from its first one received since 3 May 2026; copies count once.
WITH starts AS (
  SELECT kafka_partition, min(msg_offset) AS first_offset
  FROM advert_messages WHERE received_at >= TIMESTAMPTZ '2026-05-03 00:00:00+00' GROUP BY kafka_partition
)
SELECT DISTINCT ON (kafka_partition, msg_offset) kafka_partition, msg_offset, received_at, msg_key, value
FROM advert_messages JOIN starts USING (kafka_partition) WHERE msg_offset >= first_offset
