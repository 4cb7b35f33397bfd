WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY key, value ORDER BY timestamp, partition, "offset") AS rn
  FROM ride_messages
)
SELECT key, value, topic, partition, "offset", timestamp, timestampType FROM r WHERE rn = 1
