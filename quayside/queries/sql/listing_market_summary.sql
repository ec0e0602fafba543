WITH newest AS (
    SELECT *, json_text(listing, '$.make.const_key') AS make, json_text(listing, '$.model.const_key') AS model
    FROM parsed_listings WHERE listing_id IS NOT NULL QUALIFY record_id = max(record_id) OVER (PARTITION BY listing_id)
), active AS (
    SELECT * FROM newest WHERE json_text(listing, '$.status') = 'active' AND make IS NOT NULL AND model IS NOT NULL
), features AS (
    SELECT make, model, json_text(feature, '$.const_key') AS top_feature, count(DISTINCT listing_id) AS n
    FROM (SELECT make, model, listing_id, unnest(json_list(listing, '$.catalog_features')) AS feature FROM active)
    WHERE top_feature IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY make, model ORDER BY n DESC, top_feature) = 1
)
SELECT make, model, count(*) AS n_listings, count(DISTINCT json_text(listing, '$.seller.id')) AS n_sellers,
       median(price) AS median_price, avg(json_number(listing, '$.seller.rating_average')) AS mean_rating,
       sum(len(json_list(listing, '$.images')))::BIGINT AS n_images, top_feature
FROM active LEFT JOIN features USING (make, model)
GROUP BY ALL
