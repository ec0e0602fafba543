WITH stored AS (
    SELECT * FROM usable_issues WHERE fetched_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, arrival_id DESC) = 1
), reloaded AS (SELECT * FROM latest_issues WHERE updated_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00')
SELECT id, r.arrival_id, r.repository, r.state, r.updated_at,
       CASE WHEN s.arrival_id IS NULL THEN 'inserted' WHEN s.arrival_id = r.arrival_id THEN 'unchanged'
           ELSE 'replaced' END
           AS action
FROM reloaded r LEFT JOIN stored s USING (id)
UNION ALL
SELECT id, arrival_id, repository, state, updated_at, 'kept' FROM stored ANTI JOIN reloaded USING (id)
