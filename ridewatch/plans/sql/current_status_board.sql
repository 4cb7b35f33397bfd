WITH u AS (
  SELECT *,
         CASE WHEN regexp_full_match(timestamp_ms, '-?[0-9]+')
                   AND abs(TRY_CAST(timestamp_ms AS BIGINT)) <= 9223372036854775
              THEN epoch_ms(TRY_CAST(timestamp_ms AS BIGINT)) END AS event_time
  FROM ride_updates
),
d AS (SELECT DISTINCT * FROM u WHERE entityId IS NOT NULL AND event_time IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY entityId
                               ORDER BY event_time DESC, name DESC NULLS LAST, status DESC NULLS LAST,
                                        waitTime DESC NULLS LAST) AS rn
  FROM d
)
SELECT entityId, name, status, waitTime, event_time FROM r WHERE rn = 1
