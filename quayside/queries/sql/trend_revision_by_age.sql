WITH pairs AS (
    SELECT utc_day(started_at) - day AS age_days, abs(extracted_value - lead(extracted_value) OVER w) AS change
    FROM timeline_readings WINDOW w AS (PARTITION BY keywords, country_code, day, query ORDER BY started_at, run_id)
)
SELECT age_days, count(*) AS n_pairs, count(*) FILTER (change > 0) AS n_changed, avg(change) AS mean_abs_change,
       max(change) AS max_abs_change
FROM pairs WHERE change IS NOT NULL GROUP BY age_days
