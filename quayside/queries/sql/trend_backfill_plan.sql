WITH stretches AS (
    SELECT keywords, country_code, lag(day) OVER (PARTITION BY keywords, country_code ORDER BY day) + 1 AS gap_start,
           day - 1 AS gap_end
    FROM timeline_readings
)
SELECT *, gap_end - gap_start + 1 AS n_days, gap_start || ' ' || gap_end AS date_range FROM stretches
WHERE gap_start <= gap_end
