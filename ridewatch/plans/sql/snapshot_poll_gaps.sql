WITH p AS (
  SELECT DISTINCT feed_id, fetched_at FROM feed_snapshots
  WHERE feed_id IS NOT NULL AND fetched_at IS NOT NULL
),
l AS (
  SELECT feed_id, lag(fetched_at) OVER (PARTITION BY feed_id ORDER BY fetched_at) AS gap_start,
         fetched_at AS gap_end
  FROM p
)
SELECT feed_id, gap_start, gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
       CAST(round((epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 / 60.0) AS BIGINT) - 1 AS missed_polls
FROM l
WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 120000000
