WITH c AS (
  SELECT topic, partition, arg_min("offset", (committed_at, "offset")) AS start_offset
  FROM consumer_offsets WHERE group_id = 'wait-ranking' GROUP BY topic, partition
)
SELECT m.topic, m.partition, m."offset", m.key, m.value, m.timestamp
FROM ride_messages m JOIN c ON m.topic = c.topic AND m.partition = c.partition
WHERE m."offset" >= c.start_offset
