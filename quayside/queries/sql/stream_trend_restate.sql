WITH answers AS (
    SELECT keywords, country_code, response_id, json_object_in(body) AS answer
    FROM trend_responses JOIN source_runs USING (run_id)
    WHERE http_status = 200 AND source_name = 'trends' AND keywords IS NOT NULL AND country_code IS NOT NULL
), listed AS (SELECT * EXCLUDE (answer), json_list(answer, '$.interest_over_time.timeline_data') AS points
FROM answers),
winners AS (
    SELECT keywords, country_code, json_text(point, '$.date') AS date, response_id,
           json_list(point, '$.values') AS entries
    FROM (SELECT * EXCLUDE (points), unnest(range(len(points))) AS position, unnest(points) AS point FROM listed)
    WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY keywords, country_code, date ORDER BY response_id DESC, position DESC) = 1
)
SELECT * EXCLUDE (entries), len(entries) AS n_values,
       coalesce(list_sum([json_integer(entry, '$.extracted_value') FOR entry IN entries]), 0)::BIGINT AS value_sum
FROM winners
