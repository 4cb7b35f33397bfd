WITH u AS (
  SELECT *,
         CASE WHEN regexp_full_match(timestamp_ms, '-?[0-9]+')
                   AND abs(TRY_CAST(timestamp_ms AS BIGINT)) <= 9223372036854775
              THEN epoch_ms(TRY_CAST(timestamp_ms AS BIGINT)) END AS event_time
  FROM ride_updates
),
w AS (
  SELECT *, epoch_ms((epoch_ms(event_time) // 300000) * 300000) AS window_start
  FROM u WHERE event_time IS NOT NULL AND status <> 'CLOSED'
),
r AS (
  SELECT *, window_start + INTERVAL 5 MINUTE AS window_end,
         row_number() OVER (PARTITION BY window_start
                            ORDER BY waitTime DESC NULLS LAST, entityId ASC NULLS LAST, event_time ASC NULLS LAST,
                                     name ASC NULLS LAST, status ASC NULLS LAST, timestamp_ms ASC NULLS LAST,
                                     entityType ASC NULLS LAST) AS row_num
  FROM w
)
SELECT window_start, window_end, name, waitTime, status, row_num FROM r WHERE row_num <= 5
