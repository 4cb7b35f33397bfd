WITH d AS (SELECT DISTINCT * FROM ranked_wait_times WHERE status = 'OPERATING' AND waitTime > 0)
SELECT window_end_time,
       CAST(row_number() OVER (PARTITION BY window_end_time
                               ORDER BY waitTime DESC, ride_rank, entityId NULLS FIRST, name NULLS FIRST) AS INTEGER) AS ride_rank,
       entityId, name, waitTime, status
FROM d
