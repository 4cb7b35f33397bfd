WITH r AS (
  SELECT topic, partition, "offset", timestamp, key, value, decode(value) AS s
  FROM ride_messages WHERE value IS NOT NULL
),
o AS (SELECT * FROM r WHERE json_valid(s) AND json_type(s) = 'OBJECT'),
d AS (
  SELECT topic, partition, "offset", timestamp,
         s->>'$.entityId' AS entityId,
         s->>'$.timestamp_ms' AS timestamp_ms,
         s->>'$.status' AS status,
         s->>'$.name' AS name,
         CASE json_type(s, '$.waitTime')
           WHEN 'BIGINT' THEN TRY_CAST(s->>'$.waitTime' AS INTEGER)
           WHEN 'UBIGINT' THEN TRY_CAST(s->>'$.waitTime' AS INTEGER)
           WHEN 'DOUBLE' THEN CASE WHEN trunc(CAST(s->>'$.waitTime' AS DOUBLE)) BETWEEN -2147483648 AND 2147483647
                                   THEN CAST(trunc(CAST(s->>'$.waitTime' AS DOUBLE)) AS INTEGER) END
           WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(s->>'$.waitTime'), '[+-]?[0-9]+')
                                    THEN TRY_CAST(trim(s->>'$.waitTime') AS INTEGER) END
         END AS waitTime,
         s->>'$.entityType' AS entityType
  FROM o
),
u AS (
  SELECT *,
         CASE WHEN regexp_full_match(timestamp_ms, '-?[0-9]+')
                   AND abs(TRY_CAST(timestamp_ms AS BIGINT)) <= 9223372036854775
              THEN epoch_ms(TRY_CAST(timestamp_ms AS BIGINT)) END AS event_time
  FROM d
)
SELECT topic, partition, "offset", entityId, timestamp_ms, status, name, waitTime, entityType, event_time FROM u
