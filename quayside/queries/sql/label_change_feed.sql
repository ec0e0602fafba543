WITH sets AS (
    SELECT id, updated_at AS changed_at, repository,
           coalesce(list_distinct([item.name FOR item IN labels]), []) AS names
    FROM distinct_versions
), compared AS (SELECT *, lag(names, 1, []) OVER (PARTITION BY id ORDER BY changed_at) AS earlier FROM sets)
SELECT id, changed_at, unnest([name FOR name IN names IF NOT list_contains(earlier, name)]) AS label_name,
       'added' AS change, repository
FROM compared
UNION ALL
SELECT id, changed_at, unnest([name FOR name IN earlier IF NOT list_contains(names, name)]), 'removed', repository
FROM compared
