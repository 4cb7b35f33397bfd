WITH u AS (
  SELECT *,
         CASE WHEN regexp_full_match(timestamp_ms, '-?[0-9]+')
                   AND abs(TRY_CAST(timestamp_ms AS BIGINT)) <= 9223372036854775
              THEN epoch_ms(TRY_CAST(timestamp_ms AS BIGINT)) END AS event_time
  FROM ride_updates
)
SELECT status, count(*) AS n_rows,
       count(*) FILTER (WHERE waitTime IS NULL) AS n_null_wait,
       count(*) FILTER (WHERE waitTime = 0) AS n_zero_wait,
       count(*) FILTER (WHERE waitTime > 0) AS n_positive_wait,
       count(*) FILTER (WHERE event_time IS NULL) AS n_null_time
FROM u GROUP BY status
