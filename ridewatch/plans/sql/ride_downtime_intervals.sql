WITH u AS (
  SELECT *,
         CASE WHEN regexp_full_match(timestamp_ms, '-?[0-9]+')
                   AND abs(TRY_CAST(timestamp_ms AS BIGINT)) <= 9223372036854775
              THEN epoch_ms(TRY_CAST(timestamp_ms AS BIGINT)) END AS event_time
  FROM ride_updates
),
d AS (SELECT DISTINCT * FROM u WHERE entityId IS NOT NULL AND event_time IS NOT NULL),
s AS (
  SELECT *, coalesce(status = 'DOWN', false) AS is_down,
         row_number() OVER o AS seq,
         lead(event_time) OVER o AS next_time,
         coalesce(lag(coalesce(status = 'DOWN', false)) OVER o, false) AS prev_down
  FROM d
  WINDOW o AS (PARTITION BY entityId ORDER BY event_time, status ASC NULLS LAST, waitTime ASC NULLS LAST,
               name ASC NULLS LAST, timestamp_ms ASC NULLS LAST, entityType ASC NULLS LAST)
),
g AS (
  SELECT *, sum(CASE WHEN is_down AND NOT prev_down THEN 1 ELSE 0 END)
            OVER (PARTITION BY entityId ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM s
)
SELECT entityId, min(event_time) AS down_from, arg_max_null(next_time, seq) AS down_until, count(*) AS n_obs
FROM g WHERE is_down GROUP BY entityId, run
