-- The latest usable delivery of each issue.
SELECT * FROM usable_issues
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, arrival_id DESC) = 1
