SELECT key, count(*) AS est_n FROM ride_messages GROUP BY key
HAVING count(*) >= 0.01 * (SELECT count(*) FROM ride_messages)
