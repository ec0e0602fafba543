WITH loaded AS (
    SELECT id, max(updated_at) AS loaded_updated_at FROM marked_issues
    WHERE updated_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND (mark IS NULL OR updated_at >= mark)
    GROUP BY id
)
SELECT id, repository, if(loaded_updated_at IS NULL, 'missing', 'stale') AS problem, updated_at AS full_updated_at,
       loaded_updated_at
FROM latest_issues LEFT JOIN loaded USING (id)
WHERE loaded_updated_at IS NULL OR loaded_updated_at < updated_at
