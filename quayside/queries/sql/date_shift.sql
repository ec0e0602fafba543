WITH texts AS (SELECT record_id, json_text(listing, '$.registration_date') AS registration_date FROM parsed_listings),
dates AS (
    SELECT *, CASE WHEN regexp_full_match(registration_date, '(19|2\d)\d\d-\d\d-\d\d')
           THEN try_cast(registration_date AS DATE) END AS d
    FROM texts
)
SELECT record_id, registration_date, strftime(d + 2 + INTERVAL 1 MONTH, '%Y-%m-%d') AS plus_2d_1m,
       strftime(d + INTERVAL 13 MONTH, '%Y-%m-%d') AS plus_1m_1y, strftime(d - 180, '%Y-%m-%d') AS minus_180d,
       strftime(d - 7 - INTERVAL 6 MONTH, '%Y-%m-%d') AS minus_1w_6m
FROM dates
