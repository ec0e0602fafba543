-- The payloads that are JSON objects, with their id and any price above 0.
SELECT *, json_text(listing, '$.id') AS listing_id, nullif(greatest(json_number(listing, '$.price'), 0), 0) AS price
FROM (SELECT record_id, load_id, fetched_at, json_object_in(payload) AS listing FROM listing_records)
WHERE listing IS NOT NULL
