WITH r AS (
  SELECT topic, partition, "offset", key, value, decode(value) AS s
  FROM ride_messages WHERE value IS NOT NULL
),
c AS (
  SELECT *,
         CASE WHEN NOT json_valid(s) THEN 'malformed'
              WHEN json_type(s) <> 'OBJECT' THEN 'not_object'
              WHEN json_type(s, '$.waitTime') IS NULL OR json_type(s, '$.waitTime') = 'NULL' THEN NULL
              WHEN json_type(s, '$.waitTime') IN ('BIGINT', 'UBIGINT')
                   AND TRY_CAST(s->>'$.waitTime' AS INTEGER) IS NOT NULL THEN NULL
              WHEN json_type(s, '$.waitTime') = 'DOUBLE'
                   AND trunc(CAST(s->>'$.waitTime' AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN NULL
              WHEN json_type(s, '$.waitTime') = 'VARCHAR'
                   AND regexp_full_match(trim(s->>'$.waitTime'), '[+-]?[0-9]+')
                   AND TRY_CAST(trim(s->>'$.waitTime') AS INTEGER) IS NOT NULL THEN NULL
              ELSE 'bad_wait' END AS reason
  FROM r
)
SELECT topic, partition, "offset", key, value, reason FROM c WHERE reason IS NOT NULL
