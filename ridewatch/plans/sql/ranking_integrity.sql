WITH r AS (SELECT * FROM ranked_wait_times),
w AS (
  SELECT window_end_time, count(*) AS n_rows, max(ride_rank) AS max_rank, min(ride_rank) AS min_rank,
         count(DISTINCT ride_rank) AS n_ranks,
         bool_and(coalesce(status = 'OPERATING' AND waitTime > 0, false)) AS valid
  FROM r GROUP BY window_end_time
),
d AS (SELECT window_end_time, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM r) GROUP BY window_end_time),
o AS (
  SELECT window_end_time,
         bool_and(coalesce(nxt IS NULL OR waitTime >= nxt, false)) AS ordered
  FROM (SELECT window_end_time, waitTime,
               min(waitTime) OVER (PARTITION BY window_end_time ORDER BY ride_rank
                                   RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nxt
        FROM r)
  GROUP BY window_end_time
)
SELECT w.window_end_time, w.n_rows, d.n_distinct, w.max_rank,
       coalesce(w.min_rank = 1 AND w.max_rank = w.n_rows AND w.n_ranks = w.n_rows AND w.valid AND o.ordered, false) AS ok
FROM w JOIN d USING (window_end_time) JOIN o USING (window_end_time)
