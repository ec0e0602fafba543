WITH dated AS (
    SELECT id, arrival_id, repository, state, updated_at, fetched_at,
           DATE '2026-01-12' + 7 * unnest(range(24))::INT AS as_of
    FROM usable_issues
), seen AS (
    SELECT *, utc_day(updated_at) < as_of AS happened, happened AND utc_day(fetched_at) < as_of AS fetched FROM dated
), chosen AS (
    SELECT *,
        happened AND row_number() OVER (PARTITION BY id, as_of, happened ORDER BY updated_at DESC, arrival_id DESC) = 1
            AS is_true,
        fetched AND row_number() OVER (PARTITION BY id, as_of, fetched ORDER BY updated_at DESC, arrival_id DESC) = 1
            AS is_known
    FROM seen
)
SELECT repository, as_of, count(*) FILTER (is_true) AS n_issues, count(*) FILTER (is_true AND state = 'open') AS n_open,
       count(*) FILTER (is_known) AS n_known, count(*) FILTER (is_known AND state = 'open') AS n_known_open
FROM chosen GROUP BY ALL
