SELECT window_end_time, ride_rank, entityId, name, waitTime, status FROM ranked_wait_times
WHERE window_end_time >= (SELECT min(window_end_time) FROM ranked_wait_times)
  AND window_end_time < (SELECT min(window_end_time) FROM ranked_wait_times) + INTERVAL 10 MINUTE
