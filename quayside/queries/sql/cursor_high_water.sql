WITH fresh AS (
    SELECT b.repository, bookmark AS old_bookmark, id, updated_at,
           coalesce(max(updated_at) OVER (PARTITION BY b.repository), bookmark) AS new_bookmark
    FROM repository_bookmarks b LEFT JOIN usable_issues u ON u.repository = b.repository AND updated_at >= bookmark
)
SELECT repository, old_bookmark, new_bookmark, count(id) AS n_rows,
       count(DISTINCT id) FILTER (updated_at = new_bookmark) AS n_boundary_ids
FROM fresh GROUP BY ALL
