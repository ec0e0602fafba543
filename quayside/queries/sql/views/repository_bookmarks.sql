-- The saved or initial bookmark of every repository.
SELECT repository, coalesce(instant(cursor_value), TIMESTAMPTZ '2026-01-01 00:00:00+00') AS bookmark
FROM (SELECT repository FROM issue_versions UNION SELECT repository FROM saved_bookmarks)
LEFT JOIN (
    SELECT * FROM saved_bookmarks QUALIFY row_number() OVER (PARTITION BY repository ORDER BY state_id DESC) = 1
) USING (repository)
