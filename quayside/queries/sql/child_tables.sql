SELECT 'issues__labels' AS child_table, arrival_id, list_idx, item.id AS element_id, item.name, item.color,
       item."default" AS is_default, item.description, NULL AS login, NULL AS site_admin
FROM (SELECT arrival_id, unnest(range(len(labels))) AS list_idx, unnest(labels) AS item FROM issue_versions)
UNION ALL
SELECT 'issues__assignees', arrival_id, list_idx, item.id, NULL, NULL, NULL, NULL, item.login, item.site_admin
FROM (SELECT arrival_id, unnest(range(len(assignees))) AS list_idx, unnest(assignees) AS item FROM issue_versions)
