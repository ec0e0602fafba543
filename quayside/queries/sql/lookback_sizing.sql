WITH lagged AS (
    SELECT repository, epoch_us(mark) - epoch_us(updated_at) AS behind,
           row_number() OVER (PARTITION BY repository, id, updated_at ORDER BY fetched_at, arrival_id) = 1 AS is_new
    FROM marked_issues
), tried AS (
    SELECT *, behind BETWEEN 1 AND overlap_days * 86400000000 AS caught
    FROM (SELECT *, unnest([1, 7, 30, 180]) AS overlap_days FROM lagged)
)
SELECT repository, overlap_days, count(*) FILTER (is_new AND behind > 0) AS n_late,
       count(*) FILTER (is_new AND caught) AS n_caught, count(*) FILTER (NOT is_new AND caught) AS n_reread,
       max(behind // 1000000) FILTER (is_new AND behind > 0) AS max_lag_seconds
FROM tried GROUP BY ALL
