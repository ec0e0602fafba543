-- The last delivery of each issue and cursor.
SELECT * FROM usable_issues
QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY arrival_id DESC) = 1
