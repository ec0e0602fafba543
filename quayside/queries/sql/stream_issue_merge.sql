SELECT id, arrival_id, repository, state, updated_at,
       coalesce(array_to_string([item.name FOR item IN labels IF item.name IS NOT NULL], '|'), '') AS label_names,
       coalesce(len(assignees), 0) AS n_assignees
FROM latest_issues
