WITH runs AS (
    SELECT run_id, timezone('UTC', started_at) AS clock, coalesce(option_number(days_overlap), 180) AS n, tz_offset
    FROM source_runs WHERE source_name = 'trends'
)
SELECT run_id, CASE WHEN abs(n) <= 36500 THEN clock::DATE - n::INT END AS range_start, clock::DATE AS range_end,
       range_start || ' ' || range_end AS date_range, option_number(tz_offset) AS tz_minutes,
       strftime(clock, '%Y%m%d%H%M%S') AS compact_stamp, strftime(clock, '%Y%m%d_%H%M%S') AS file_stamp
FROM runs
