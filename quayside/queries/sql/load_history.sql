WITH logged AS (
    SELECT load_id, min(schema_name) AS schema_name, min(inserted_at) FILTER (status = 0) AS completed_at, count(*) AS n
    FROM (SELECT DISTINCT * FROM load_log) GROUP BY load_id
), i AS (SELECT load_id, count(*) AS n, min(fetched_at) AS fetched_at FROM issue_versions GROUP BY load_id),
l AS (SELECT load_id, count(*) AS n, min(fetched_at) AS fetched_at FROM listing_records GROUP BY load_id)
SELECT load_id, schema_name,
       CASE WHEN completed_at IS NOT NULL THEN 'completed' WHEN logged.n > 0 THEN 'failed'
           ELSE 'unlogged' END AS outcome,
       completed_at, coalesce(logged.n, 0) AS n_log_rows, coalesce(i.n, 0) AS n_issue_rows,
       coalesce(l.n, 0) AS n_listing_rows, least(i.fetched_at, l.fetched_at) AS first_fetched_at
FROM logged FULL JOIN i USING (load_id) FULL JOIN l USING (load_id)
