WITH names AS (SELECT DISTINCT id, unnest(labels).name AS label_name FROM latest_issues)
SELECT repository, label_name, count(*) AS n_issues, count(*) FILTER (state = 'open') AS n_open,
       count(DISTINCT author.id) AS n_authors, coalesce(sum(comments), 0)::BIGINT AS comments,
       coalesce(sum(reactions."+1"), 0)::BIGINT AS upvotes, max(updated_at) AS last_updated_at
FROM latest_issues LEFT JOIN (SELECT * FROM names WHERE label_name IS NOT NULL) USING (id)
GROUP BY ALL
