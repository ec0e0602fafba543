WITH tracked AS (
    SELECT id, updated_at, [state, title, assignee.login, milestone.title] AS fields FROM distinct_versions
), starts AS (
    SELECT * FROM tracked QUALIFY fields IS DISTINCT FROM lag(fields) OVER (PARTITION BY id ORDER BY updated_at)
)
SELECT id, row_number() OVER w AS period_no, updated_at AS valid_from, lead(updated_at) OVER w AS valid_to,
       lead(updated_at) OVER w IS NULL AS is_current, fields[1] AS state, fields[2] AS title,
       fields[3] AS assignee__login, fields[4] AS milestone__title
FROM starts WINDOW w AS (PARTITION BY id ORDER BY updated_at)
