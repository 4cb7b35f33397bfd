SELECT key, count(*) AS n, count(*) / (SELECT count(*) FROM ride_messages)::DOUBLE AS share
FROM ride_messages GROUP BY key ORDER BY n DESC, key ASC NULLS FIRST LIMIT 10
