-- The data lines that have a key, with their value as a number.
SELECT * EXCLUDE (parsed), CASE WHEN isfinite(parsed) THEN parsed END AS number
FROM (
    SELECT *, CASE WHEN regexp_full_match(value, '-?\d+(\.\d+)?([eE][+-]?\d+)?')
           THEN try_cast(value AS DOUBLE) END AS parsed
    FROM checked_lines WHERE indicator_country_date IS NOT NULL
)
