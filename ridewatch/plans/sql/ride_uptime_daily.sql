WITH u AS (
  SELECT entityId, status,
         CASE WHEN regexp_full_match(timestamp_ms, '-?[0-9]+')
                   AND abs(TRY_CAST(timestamp_ms AS BIGINT)) <= 9223372036854775
              THEN epoch_ms(TRY_CAST(timestamp_ms AS BIGINT)) END AS event_time
  FROM ride_updates
)
SELECT entityId, CAST(event_time AS DATE) AS day, count(*) AS n_obs,
       CAST(count(*) FILTER (WHERE status = 'OPERATING') AS DOUBLE) / count(*) AS operating_share,
       CAST(count(*) FILTER (WHERE status = 'DOWN') AS DOUBLE) / count(*) AS down_share
FROM u
WHERE entityId IS NOT NULL AND event_time IS NOT NULL
GROUP BY entityId, CAST(event_time AS DATE)
