WITH kept AS (
    SELECT listing_id, instant(updated_at) AS changed_at, price
    FROM (SELECT *, json_text(listing, '$.updated_at') AS updated_at FROM parsed_listings)
    WHERE listing_id IS NOT NULL AND changed_at IS NOT NULL AND price IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY listing_id, changed_at)
), compared AS (
    SELECT listing_id, changed_at, lag(price) OVER w AS old_price, price AS new_price,
           price / first_value(price) OVER w AS ratio_to_first
    FROM kept WINDOW w AS (PARTITION BY listing_id ORDER BY changed_at)
)
SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY changed_at) AS change_no FROM compared
WHERE old_price <> new_price
