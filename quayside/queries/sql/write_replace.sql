WITH last_runs AS (
    SELECT keywords, country_code, run_id FROM complete_timeline_runs
    QUALIFY row_number() OVER (PARTITION BY keywords, country_code ORDER BY started_at DESC, run_id DESC) = 1
)
SELECT keywords, country_code, run_id, count(position) AS n_points, coalesce(sum(len(entries)), 0)::BIGINT AS n_values,
       coalesce(sum(list_sum([json_integer(entry, '$.extracted_value') FOR entry IN entries])), 0)::BIGINT AS value_sum
FROM last_runs LEFT JOIN timeline_points USING (keywords, country_code, run_id)
GROUP BY ALL
