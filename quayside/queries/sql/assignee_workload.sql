WITH listed AS (SELECT id, unnest(assignees) AS person FROM latest_issues WHERE state = 'open'),
assigned AS (SELECT id, person.id AS assignee_id, min(person.login) AS login FROM listed
    WHERE person.id IS NOT NULL GROUP BY ALL),
named AS (SELECT *, coalesce([item.name FOR item IN labels], []) AS names FROM latest_issues)
SELECT assignee_id, min(login) AS login, count(*) AS n_issues, count(DISTINCT repository) AS n_repositories,
       count(*) FILTER (list_contains(names, 'bug')) AS n_bugs,
       len(list_distinct(flatten(list(names)))) AS n_label_names,
       coalesce(sum(comments), 0)::BIGINT AS comments, min(instant(created_at)) AS oldest_created_at
FROM assigned JOIN named USING (id)
GROUP BY assignee_id
