WITH requests AS (
    SELECT source_name, min(fetched_at) AS began, count(*) FILTER (http_status = 200 AND attempt = 1) > 0 AS at_once,
           count(*) FILTER (http_status = 200) > 0 AS answered, count(*) AS attempts,
           count(*) FILTER (http_status IS NULL) AS timeouts, count(*) FILTER (http_status IN (403, 429)) AS throttled,
           count(*) FILTER (http_status BETWEEN 500 AND 599) AS server_errors
    FROM all_responses GROUP BY source_name, run_id, page
)
SELECT source_name, utc_day(began) AS day, count(*) AS n_requests, count(*) FILTER (at_once) AS n_first_try,
       count(*) FILTER (answered AND NOT at_once) AS n_recovered, count(*) FILTER (NOT answered) AS n_failed,
       sum(attempts)::BIGINT AS n_attempts, sum(timeouts)::BIGINT AS n_timeouts, sum(throttled)::BIGINT AS n_throttled,
       sum(server_errors)::BIGINT AS n_server_errors
FROM requests GROUP BY ALL
