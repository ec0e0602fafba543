WITH kept AS (
    SELECT * FROM timeline_readings
    QUALIFY rank() OVER (PARTITION BY keywords, country_code, day ORDER BY started_at DESC, run_id DESC) = 1
), weeks AS (
    SELECT keywords, country_code, date_trunc('week', day)::DATE AS week_start, query, count(*) AS n_days,
           avg(extracted_value) AS mean_value, sum(extracted_value) AS total
    FROM kept GROUP BY ALL
)
SELECT * EXCLUDE (total), total / nullif(sum(total) OVER w, 0) AS share,
       rank() OVER (w ORDER BY total DESC) AS term_rank
FROM weeks WINDOW w AS (PARTITION BY keywords, country_code, week_start)
