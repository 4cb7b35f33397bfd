SELECT count(*) AS n FROM ride_updates
