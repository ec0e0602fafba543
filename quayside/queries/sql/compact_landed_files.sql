WITH judged AS (
    SELECT *, indicator_country_date IS NOT NULL
              AND line_id = max(line_id) OVER (PARTITION BY folder, indicator_country_date) AS kept
    FROM checked_lines
)
SELECT folder, count(DISTINCT file_path) AS n_files_before, count(*) AS n_lines_before,
       count(*) - count(indicator_country_date) AS n_quarantined, count(*) FILTER (kept) AS n_lines_after,
       coalesce(sum(strlen(line_text)) FILTER (kept), 0)::BIGINT AS n_bytes_after
FROM judged GROUP BY folder
