-- Deliveries with an id and a cursor, which becomes a time.
SELECT * FROM (SELECT * REPLACE (instant(updated_at) AS updated_at) FROM issue_versions)
WHERE id IS NOT NULL AND updated_at IS NOT NULL
