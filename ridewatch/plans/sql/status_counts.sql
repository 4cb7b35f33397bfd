SELECT count(*) AS n, status FROM ride_updates GROUP BY status ORDER BY status ASC NULLS LAST LIMIT 5
