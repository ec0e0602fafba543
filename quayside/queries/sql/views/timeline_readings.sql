-- The last integer value per run, day and query.
SELECT * FROM (
    SELECT * EXCLUDE (entry), json_text(entry, '$.query') AS query,
           json_integer(entry, '$.extracted_value') AS extracted_value
    FROM (
        SELECT * EXCLUDE (entries), DATE '1970-01-01' + (try_cast(timestamp AS BIGINT) // 86400)::INT AS day,
               unnest(range(len(entries))) AS place, unnest(entries) AS entry
        FROM timeline_points WHERE regexp_full_match(timestamp, '\d{1,10}')
    )
)
WHERE query IS NOT NULL AND extracted_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, day, query ORDER BY position DESC, place DESC) = 1
