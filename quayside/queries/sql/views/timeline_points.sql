-- The points of those runs, each with its list of values.
SELECT * EXCLUDE (point), json_text(point, '$.date') AS date, json_text(point, '$.timestamp') AS timestamp,
       json_list(point, '$.values') AS entries
FROM (
    SELECT * EXCLUDE (points), unnest(range(len(points)))::INT AS position, unnest(points) AS point
    FROM (
        SELECT * EXCLUDE (answer), json_list(answer, '$.interest_over_time.timeline_data') AS points
        FROM complete_timeline_runs
    )
)
