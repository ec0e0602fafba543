WITH changes AS (
    SELECT *, lag(value) OVER w AS old_value, number - lag(number) OVER w AS delta FROM keyed_lines
    WINDOW w AS (PARTITION BY folder, indicator_country_date ORDER BY line_id)
    QUALIFY row_number() OVER w > 1 AND old_value IS DISTINCT FROM value
)
SELECT line_id, folder, indicator_country_date, written_at, old_value, value AS new_value,
       CASE WHEN old_value IS NULL THEN 'filled' WHEN value IS NULL THEN 'withdrawn' ELSE 'revised' END AS kind,
       row_number() OVER (PARTITION BY folder, indicator_country_date ORDER BY line_id) AS revision_no, delta
FROM changes
