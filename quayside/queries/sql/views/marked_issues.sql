-- Usable deliveries with the greatest cursor that their repository delivered on earlier days.
SELECT *, max(updated_at) OVER (
    PARTITION BY repository ORDER BY utc_day(fetched_at)
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
) AS mark
FROM usable_issues
