-- Trends runs that name a timeline and whose answer is a JSON object.
SELECT run_id, started_at, keywords, country_code, option_number(days_overlap) AS days_overlap, attempt, answer
FROM source_runs
JOIN (
    SELECT run_id, attempt, json_object_in(body) AS answer FROM trend_responses WHERE http_status = 200
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY response_id) = 1
) USING (run_id)
WHERE source_name = 'trends' AND keywords IS NOT NULL AND country_code IS NOT NULL AND answer IS NOT NULL
