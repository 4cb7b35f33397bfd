WITH u AS (
  SELECT *,
         CASE WHEN regexp_full_match(timestamp_ms, '-?[0-9]+')
                   AND abs(TRY_CAST(timestamp_ms AS BIGINT)) <= 9223372036854775
              THEN epoch_ms(TRY_CAST(timestamp_ms AS BIGINT)) END AS event_time
  FROM ride_updates
),
w AS (
  SELECT *, epoch_ms((epoch_ms(event_time) // 3600000) * 3600000) AS window_start
  FROM u WHERE event_time IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 3600 SECOND AS window_end, name,
       count(*) AS n_obs, CAST(trunc(sum(waitTime)::DOUBLE / count(waitTime)) AS INTEGER) AS avg_wait, max(waitTime) AS max_wait
FROM w GROUP BY window_start, name
