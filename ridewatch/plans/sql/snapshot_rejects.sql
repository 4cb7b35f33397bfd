SELECT snapshot_id, feed_id, fetched_at, payload,
       CASE WHEN payload IS NULL THEN 'missing' WHEN NOT json_valid(payload) THEN 'malformed' ELSE 'not_object' END AS reason
FROM feed_snapshots
WHERE payload IS NULL OR NOT json_valid(payload) OR json_type(payload) <> 'OBJECT'
