SELECT status, count(*) AS n FROM ride_updates GROUP BY status
