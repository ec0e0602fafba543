WITH winners AS (
    SELECT json_text(line, '$.indicator_id') AS indicator_id, json_text(line, '$.country_id') AS country_id,
           try_cast(date AS INT) AS year, number
    FROM keyed_lines WHERE regexp_full_match(date, '\d{4}') AND indicator_id IS NOT NULL AND country_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY indicator_id, country_id, date)
), heads AS (SELECT * FROM winners WHERE indicator_id = 'PP.HEAD.TOTL' AND number > 0),
divided AS (
    SELECT w.indicator_id, w.country_id, w.year, w.number AS value, h.year AS headcount_year, h.number AS headcount,
           w.number / h.number AS per_head
    FROM winners w ASOF LEFT JOIN heads h ON w.country_id = h.country_id AND w.year >= h.year
    WHERE w.indicator_id <> 'PP.HEAD.TOTL' AND w.number IS NOT NULL
)
SELECT *, CASE WHEN per_head IS NOT NULL
       THEN rank() OVER (PARTITION BY indicator_id, year ORDER BY per_head DESC NULLS LAST) END
              AS country_rank
FROM divided
