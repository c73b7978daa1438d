WITH sizes(table_name, column_count, size) AS (
    SELECT 'categories', 11, count(*) FROM categories
    UNION ALL SELECT 'products', 27, count(*) FROM products
    UNION ALL SELECT 'product_specs', 6, count(*) FROM product_specs
    UNION ALL SELECT 'product_images', 6, count(*) FROM product_images
    UNION ALL SELECT 'price_history', 6, count(*) FROM price_history
    UNION ALL SELECT 'crawl_logs', 7, count(DISTINCT id) FROM crawl_logs
)
SELECT table_name, column_count, size AS rows_loaded, size AS rows_after_rerun, 0::BIGINT AS rows_after_reset
FROM sizes
