WITH c AS (
  SELECT group_id, topic, partition, arg_max("offset", (committed_at, "offset")) AS committed_offset
  FROM consumer_offsets GROUP BY group_id, topic, partition
),
e AS (SELECT topic, partition, max("offset") + 1 AS end_offset FROM ride_messages GROUP BY topic, partition)
SELECT c.group_id, c.topic, c.partition, c.committed_offset, e.end_offset, e.end_offset - c.committed_offset AS lag
FROM c LEFT JOIN e ON c.topic = e.topic AND c.partition = e.partition
