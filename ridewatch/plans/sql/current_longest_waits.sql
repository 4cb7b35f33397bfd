WITH u AS (
  SELECT *,
         CASE WHEN regexp_full_match(timestamp_ms, '-?[0-9]+')
                   AND abs(TRY_CAST(timestamp_ms AS BIGINT)) <= 9223372036854775
              THEN epoch_ms(TRY_CAST(timestamp_ms AS BIGINT)) END AS event_time
  FROM ride_updates
)
SELECT entityId, timestamp_ms, status, name, waitTime, entityType, event_time
FROM u
WHERE timestamp_ms = (SELECT max(timestamp_ms) FROM u WHERE event_time IS NOT NULL)
  AND status = 'OPERATING'
ORDER BY waitTime DESC NULLS LAST, entityId ASC NULLS LAST, name ASC NULLS LAST, status ASC NULLS LAST
LIMIT 50
