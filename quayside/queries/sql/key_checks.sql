WITH conflicts AS (
    SELECT load_id, count(DISTINCT id) AS n FROM usable_issues a JOIN usable_issues b USING (load_id, id, updated_at)
    WHERE a.title IS DISTINCT FROM b.title OR a.state IS DISTINCT FROM b.state OR a.comments IS DISTINCT FROM b.comments
    GROUP BY load_id
), counted AS (
    SELECT load_id, count(*) AS n_rows, count(*) - count(id) AS n_null_key,
           count(*) - count(instant(updated_at)) AS n_bad_cursor,
           count(DISTINCT id) FILTER (copies > 1) AS n_repeated_keys,
           count(id) - count(DISTINCT id) AS n_extra_rows
    FROM (SELECT *, count(*) OVER (PARTITION BY load_id, id) AS copies FROM issue_versions) GROUP BY load_id
)
SELECT counted.*, coalesce(n, 0) AS n_tied_conflicts, n_null_key + n_bad_cursor = 0 AS passed
FROM counted LEFT JOIN conflicts USING (load_id)
