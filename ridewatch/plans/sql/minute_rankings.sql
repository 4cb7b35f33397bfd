WITH u AS (
  SELECT *,
         CASE WHEN regexp_full_match(timestamp_ms, '-?[0-9]+')
                   AND abs(TRY_CAST(timestamp_ms AS BIGINT)) <= 9223372036854775
              THEN epoch_ms(TRY_CAST(timestamp_ms AS BIGINT)) END AS event_time
  FROM ride_updates
),
w AS (
  SELECT *, epoch_ms((epoch_ms(event_time) // 60000) * 60000) + INTERVAL 1 MINUTE AS window_end
  FROM u WHERE event_time IS NOT NULL AND status = 'OPERATING' AND waitTime > 0
)
SELECT window_end AS window_end_time,
       CAST(row_number() OVER (PARTITION BY window_end
                               ORDER BY waitTime DESC NULLS LAST, entityId ASC NULLS LAST, event_time ASC NULLS LAST,
                                        name ASC NULLS LAST, status ASC NULLS LAST, timestamp_ms ASC NULLS LAST,
                                        entityType ASC NULLS LAST) AS INTEGER) AS ride_rank,
       entityId, name, waitTime, status
FROM w
