SELECT id, arrival_id, repository, title, state, comments, updated_at, n_deliveries, n_versions
FROM latest_issues
JOIN (SELECT id, count(*) AS n_deliveries, count(DISTINCT updated_at) AS n_versions FROM usable_issues GROUP BY id)
USING (id)
