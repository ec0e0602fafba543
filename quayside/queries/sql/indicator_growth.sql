WITH winners AS (
    SELECT * FROM keyed_lines QUALIFY line_id = max(line_id) OVER (PARTITION BY folder, indicator_country_date)
), periods AS (
    SELECT folder, date, try_cast(date[1:4] AS INT) AS year, date[5:] AS part, number FROM winners
    WHERE regexp_full_match(date, '\d{4}(Q[1-4]|M0[1-9]|M1[0-2])?') AND year BETWEEN 1900 AND 2999
    QUALIFY line_id = max(line_id) OVER (PARTITION BY folder, date)
)
SELECT p.folder, p.date, CASE p.part[1] WHEN 'Q' THEN 'quarter' WHEN 'M' THEN 'month' ELSE 'year' END AS frequency,
       make_date(p.year, CASE p.part[1] WHEN 'Q' THEN p.part[2:]::INT * 3 - 2 WHEN 'M' THEN p.part[2:]::INT
           ELSE 1 END, 1)
           AS period_start,
       p.number AS value, earlier.number AS prior_value, p.number / nullif(earlier.number, 0) AS growth_factor
FROM periods p
LEFT JOIN periods earlier ON earlier.folder = p.folder AND earlier.part = p.part AND earlier.year = p.year - 1
