WITH s AS (
  SELECT snapshot_id, fetched_at, payload FROM feed_snapshots
  WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND json_type(payload, '$.liveData') = 'ARRAY'
),
x AS (
  SELECT snapshot_id, fetched_at, i AS entity_index, json_extract(payload, '$.liveData[' || i || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(payload, '$.liveData') AS BIGINT))) AS i FROM s)
),
t AS (
  SELECT snapshot_id, CAST(entity_index AS INTEGER) AS entity_index,
         e->>'$.id' AS entityId,
         epoch_us(fetched_at) // 1000 AS timestamp_ms,
         e->>'$.status' AS status,
         e->>'$.name' AS name,
         CASE
           WHEN json_type(e, '$.queue') IS NULL THEN 0
           WHEN json_type(e, '$.queue') <> 'OBJECT' THEN NULL
           WHEN json_type(e, '$.queue.STANDBY') IS NULL THEN 0
           WHEN json_type(e, '$.queue.STANDBY') <> 'OBJECT' THEN NULL
           WHEN json_type(e, '$.queue.STANDBY.waitTime') IS NULL THEN 0
           WHEN json_type(e, '$.queue.STANDBY.waitTime') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(e->>'$.queue.STANDBY.waitTime' AS INTEGER)
           WHEN json_type(e, '$.queue.STANDBY.waitTime') = 'DOUBLE'
             THEN CASE WHEN trunc(CAST(e->>'$.queue.STANDBY.waitTime' AS DOUBLE)) BETWEEN -2147483648 AND 2147483647
                       THEN CAST(trunc(CAST(e->>'$.queue.STANDBY.waitTime' AS DOUBLE)) AS INTEGER) END
           WHEN json_type(e, '$.queue.STANDBY.waitTime') = 'VARCHAR'
             THEN CASE WHEN regexp_full_match(trim(e->>'$.queue.STANDBY.waitTime'), '[+-]?[0-9]+')
                       THEN TRY_CAST(trim(e->>'$.queue.STANDBY.waitTime') AS INTEGER) END
         END AS waitTime,
         e->>'$.entityType' AS entityType
  FROM x WHERE json_type(e) = 'OBJECT'
),
ev AS (SELECT * FROM t WHERE entityType = 'ATTRACTION' AND waitTime IS NOT NULL),
actual AS (
  SELECT entityId, timestamp_ms // 3600000 * 3600 AS hour, avg(waitTime) AS actual
  FROM ev WHERE status = 'OPERATING' GROUP BY ALL
),
f AS (
  SELECT fetched_at, e->>'$.id' AS entityId, unnest(json_extract(e, '$.forecast[*]')) AS f
  FROM x WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.id') = 'VARCHAR' AND json_type(e, '$.forecast') = 'ARRAY'
),
h AS (
  SELECT fetched_at, entityId, CAST(rtrim(f->>'$.time', 'Z') AS BIGINT) AS hour, CAST(f->>'$.waitTime' AS BIGINT) AS forecast
  FROM f WHERE json_type(f, '$.time') = 'VARCHAR' AND regexp_full_match(f->>'$.time', '[0-9]+Z')
           AND json_type(f, '$.waitTime') IN ('BIGINT', 'UBIGINT')
)
SELECT CAST(ceil((hour * 1000000 - epoch_us(fetched_at)) / 3600000000) AS INTEGER) AS lead_hours,
       count(*) AS n, avg(abs(forecast - actual)) AS mae, avg(forecast - actual) AS bias
FROM h JOIN actual USING (entityId, hour)
WHERE hour * 1000000 > epoch_us(fetched_at)
GROUP BY lead_hours
