WITH u AS (
  SELECT *,
         CASE WHEN regexp_full_match(timestamp_ms, '-?[0-9]+')
                   AND abs(TRY_CAST(timestamp_ms AS BIGINT)) <= 9223372036854775
              THEN epoch_ms(TRY_CAST(timestamp_ms AS BIGINT)) END AS event_time
  FROM ride_updates
),
d AS (SELECT DISTINCT * FROM u WHERE entityId IS NOT NULL AND event_time IS NOT NULL),
s AS (
  SELECT *, lag(status) OVER o AS from_status, lag(1) OVER o AS has_prev
  FROM d
  WINDOW o AS (PARTITION BY entityId ORDER BY event_time, status ASC NULLS LAST, waitTime ASC NULLS LAST,
               name ASC NULLS LAST, timestamp_ms ASC NULLS LAST, entityType ASC NULLS LAST)
)
SELECT entityId, event_time, from_status, status AS to_status
FROM s WHERE has_prev IS NOT NULL AND status IS DISTINCT FROM from_status
