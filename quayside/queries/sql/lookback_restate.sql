SELECT keywords, country_code, day, query, extracted_value, run_id,
       first_value(extracted_value) OVER (same_reading ORDER BY started_at, run_id) AS first_value,
       count(*) OVER same_reading AS n_runs
FROM timeline_readings
WHERE utc_day(started_at) - day BETWEEN 0 AND coalesce(days_overlap, 180)
WINDOW same_reading AS (PARTITION BY keywords, country_code, day, query)
QUALIFY rank() OVER (PARTITION BY keywords, country_code, day ORDER BY started_at DESC, run_id DESC) = 1
