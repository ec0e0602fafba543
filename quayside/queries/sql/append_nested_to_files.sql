WITH sized AS (
    SELECT load_id, id, fetched_at, unnest(['issues', 'issues__labels', 'issues__assignees']) AS table_name,
           unnest([1, len(labels), len(assignees)]) AS n
    FROM issue_versions
)
SELECT table_name, load_id, sum(n)::BIGINT AS n_rows, count(DISTINCT id) AS n_issues, max(fetched_at) AS last_fetched_at
FROM sized WHERE n > 0 GROUP BY ALL
