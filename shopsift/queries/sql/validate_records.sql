WITH records AS (
    SELECT DISTINCT ON (record_id) *, list_transform(specifications, lambda entry: entry.spec_key) AS spec_keys
    FROM scraped_products
), assessed AS (
    SELECT record_id, list_sort(list_filter([
        CASE WHEN length(url) > 500 THEN 'long_url' END,
        CASE WHEN length(canonical_url) > 500 THEN 'long_canonical_url' END,
        CASE WHEN length(name) > 500 THEN 'long_name' END,
        CASE WHEN length(warranty_info) > 255 THEN 'long_warranty_info' END,
        CASE WHEN length(shipping_info) > 255 THEN 'long_shipping_info' END,
        CASE WHEN length(meta_title) > 255 THEN 'long_meta_title' END,
        CASE WHEN length(brand) > 100 THEN 'long_brand' END,
        CASE WHEN length(product_code) > 100 THEN 'long_product_code' END,
        CASE WHEN length(availability) > 50 THEN 'long_availability' END,
        CASE WHEN list_count(spec_keys) < len(spec_keys) THEN 'null_spec_key' END,
        CASE WHEN list_unique(spec_keys) < list_count(spec_keys) THEN 'repeated_spec_key' END,
        CASE WHEN len(list_filter(images, lambda image: image.image_url IS NULL)) > 0 THEN 'null_image_url' END
    ], lambda problem: problem IS NOT NULL)) AS problems
    FROM records
)
SELECT record_id, len(problems) = 0 AS accepted, problems FROM assessed
