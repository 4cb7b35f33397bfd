WITH u AS (
  SELECT *,
         CASE WHEN regexp_full_match(timestamp_ms, '-?[0-9]+')
                   AND abs(TRY_CAST(timestamp_ms AS BIGINT)) <= 9223372036854775
              THEN epoch_ms(TRY_CAST(timestamp_ms AS BIGINT)) END AS event_time
  FROM ride_updates
),
r AS (SELECT entityId, event_time, status, waitTime FROM u WHERE entityId IS NOT NULL AND event_time IS NOT NULL),
span AS (SELECT entityId, min(epoch_ms(event_time) // 60000) AS a, max(epoch_ms(event_time) // 60000) AS b FROM r GROUP BY entityId),
grid AS (SELECT entityId, unnest(range(a, b + 1)) AS m FROM span),
seen AS (
  SELECT g.entityId, g.m, max(r.event_time) AS observed_at
  FROM grid g JOIN r ON r.entityId = g.entityId
   AND r.event_time < epoch_ms((g.m + 1) * 60000) AND r.event_time >= epoch_ms((g.m - 4) * 60000)
  GROUP BY g.entityId, g.m
)
SELECT s.entityId, epoch_ms(s.m * 60000) AS minute, s.observed_at, max(r.waitTime) AS waitTime, max(r.status) AS status,
       s.observed_at < epoch_ms(s.m * 60000) AS filled
FROM seen s JOIN r ON r.entityId = s.entityId AND r.event_time = s.observed_at
GROUP BY s.entityId, s.m, s.observed_at
