SELECT arrival_id, repository, id, updated_at, bookmark
FROM (SELECT * REPLACE (instant(updated_at) AS updated_at) FROM issue_versions)
JOIN repository_bookmarks USING (repository)
WHERE state = 'open' AND updated_at >= bookmark
