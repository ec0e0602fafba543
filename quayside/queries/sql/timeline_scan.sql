SELECT run_id, position, attempt, keywords AS keyword, country_code, date, timestamp,
       coalesce(len(entries), 0) AS n_values,
       coalesce(list_aggregate([json_text(entry, '$.query') FOR entry IN entries], 'string_agg', '|'), '') AS queries
FROM timeline_points
