WITH u AS (
  SELECT *,
         CASE WHEN regexp_full_match(timestamp_ms, '-?[0-9]+')
                   AND abs(TRY_CAST(timestamp_ms AS BIGINT)) <= 9223372036854775
              THEN epoch_ms(TRY_CAST(timestamp_ms AS BIGINT)) END AS event_time
  FROM ride_updates
),
p AS (SELECT DISTINCT entityId, feed_id, timezone FROM ride_parks WHERE entityId IS NOT NULL),
j AS (
  SELECT p.feed_id, p.timezone, u.entityId, u.waitTime,
         hour((u.event_time AT TIME ZONE 'UTC') AT TIME ZONE
              CASE WHEN p.timezone IN (SELECT name FROM pg_timezone_names()) THEN p.timezone ELSE 'UTC' END) AS local_hour
  FROM u LEFT JOIN p ON u.entityId = p.entityId
  WHERE u.status = 'OPERATING' AND u.waitTime IS NOT NULL AND u.event_time IS NOT NULL
)
SELECT feed_id, timezone, CAST(local_hour AS INTEGER) AS local_hour, count(*) AS n_obs, count(DISTINCT entityId) AS n_rides,
       CAST(trunc(avg(waitTime)) AS INTEGER) AS avg_wait, max(waitTime) AS max_wait
FROM j GROUP BY feed_id, timezone, local_hour
