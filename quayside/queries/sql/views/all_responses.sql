-- The attempts of all three sources.
SELECT 'issues' AS source_name, * FROM issue_pages
UNION ALL BY NAME SELECT 'indicators' AS source_name, * FROM indicator_pages
UNION ALL BY NAME SELECT 'trends' AS source_name, * FROM trend_responses
