WITH per_load AS (
    SELECT *, fetched_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00' AS in_batch FROM usable_issues
    QUALIFY row_number() OVER (PARTITION BY id, in_batch ORDER BY updated_at DESC, arrival_id DESC) = 1
), compared AS (
    SELECT *, lag(updated_at) OVER (PARTITION BY id ORDER BY in_batch) AS replaced FROM per_load
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY in_batch DESC) = 1
)
SELECT id, arrival_id, repository, state, assignee.login AS assignee__login, milestone.title AS milestone__title,
       updated_at, CASE WHEN NOT in_batch THEN 'kept' WHEN replaced IS NULL THEN 'inserted'
           ELSE 'updated' END AS action,
       coalesce(replaced > updated_at, false) AS went_back
FROM compared
