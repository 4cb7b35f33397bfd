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
o AS (
  SELECT snapshot_id, feed_id, fetched_at,
         CAST(CASE WHEN json_type(payload, '$.liveData') = 'ARRAY' THEN json_array_length(payload, '$.liveData') ELSE 0 END AS INTEGER) AS n_entities
  FROM feed_snapshots WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
),
c AS (SELECT snapshot_id, count(*) AS k FROM ev GROUP BY snapshot_id)
SELECT o.snapshot_id, o.feed_id, o.fetched_at, o.n_entities, CAST(coalesce(c.k, 0) AS INTEGER) AS n_events
FROM o LEFT JOIN c ON o.snapshot_id = c.snapshot_id
