SELECT source_name, timezone('UTC', (utc_day(fetched_at) - back::INT)::TIMESTAMP) AS window_start,
       count(*) AS n_responses,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS n_failed, n_failed / n_responses AS failure_rate,
       coalesce(sum(size), 0)::BIGINT AS n_bytes
FROM (SELECT source_name, fetched_at, http_status, strlen(body) AS size, unnest(range(7)) AS back FROM all_responses)
GROUP BY 1, 2
