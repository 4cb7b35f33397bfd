SELECT name, count(DISTINCT entityId) AS n_ids, count(*) AS n_rows
FROM ride_updates WHERE name IS NOT NULL
GROUP BY name HAVING count(DISTINCT entityId) >= 2
