WITH checks(table_name, column_name, check_kind, violations) AS (
    SELECT 'categories', 'url', 'length', count(*) FROM categories WHERE length(url) > 500
    UNION ALL SELECT 'categories', 'canonical_url', 'length', count(*) FROM categories WHERE length(canonical_url) > 500
    UNION ALL SELECT 'categories', 'name', 'length', count(*) FROM categories WHERE length(name) > 255
    UNION ALL SELECT 'categories', 'slug', 'length', count(*) FROM categories WHERE length(slug) > 255
    UNION ALL SELECT 'products', 'url', 'length', count(*) FROM products WHERE length(url) > 500
    UNION ALL SELECT 'products', 'canonical_url', 'length', count(*) FROM products WHERE length(canonical_url) > 500
    UNION ALL SELECT 'products', 'name', 'length', count(*) FROM products WHERE length(name) > 500
    UNION ALL SELECT 'products', 'slug', 'length', count(*) FROM products WHERE length(slug) > 255
    UNION ALL SELECT 'products', 'model', 'length', count(*) FROM products WHERE length(model) > 255
    UNION ALL SELECT 'products', 'warranty_info', 'length', count(*) FROM products WHERE length(warranty_info) > 255
    UNION ALL SELECT 'products', 'shipping_info', 'length', count(*) FROM products WHERE length(shipping_info) > 255
    UNION ALL SELECT 'products', 'meta_title', 'length', count(*) FROM products WHERE length(meta_title) > 255
    UNION ALL SELECT 'products', 'product_code', 'length', count(*) FROM products WHERE length(product_code) > 100
    UNION ALL SELECT 'products', 'brand', 'length', count(*) FROM products WHERE length(brand) > 100
    UNION ALL SELECT 'products', 'hash_content', 'length', count(*) FROM products WHERE length(hash_content) > 64
    UNION ALL SELECT 'products', 'availability', 'length', count(*) FROM products WHERE length(availability) > 50
    UNION ALL SELECT 'product_specs', 'spec_key', 'length', count(*) FROM product_specs WHERE length(spec_key) > 255
    UNION ALL SELECT 'product_specs', 'spec_group', 'length', count(*) FROM product_specs WHERE length(spec_group) > 255
    UNION ALL SELECT 'product_images', 'image_url', 'length', count(*) FROM product_images WHERE length(image_url) > 500
    UNION ALL SELECT 'product_images', 'alt', 'length', count(*) FROM product_images WHERE length(alt) > 255
    UNION ALL SELECT 'crawl_logs', 'url', 'length', count(DISTINCT id) FROM crawl_logs WHERE length(url) > 500
    UNION ALL SELECT 'crawl_logs', 'session_id', 'length', count(DISTINCT id) FROM crawl_logs WHERE length(session_id) > 64
    UNION ALL SELECT 'categories', 'parent_id', 'reference', count(child.parent_id)
        FROM categories child ANTI JOIN categories parent ON parent.id = child.parent_id
    UNION ALL SELECT 'products', 'category_id', 'reference', count(child.category_id)
        FROM products child ANTI JOIN categories parent ON parent.id = child.category_id
    UNION ALL SELECT 'product_specs', 'product_id', 'reference', count(child.product_id)
        FROM product_specs child ANTI JOIN products parent ON parent.id = child.product_id
    UNION ALL SELECT 'product_images', 'product_id', 'reference', count(child.product_id)
        FROM product_images child ANTI JOIN products parent ON parent.id = child.product_id
    UNION ALL SELECT 'price_history', 'product_id', 'reference', count(child.product_id)
        FROM price_history child ANTI JOIN products parent ON parent.id = child.product_id
    UNION ALL SELECT 'categories', 'url', 'unique', count(*)
        FROM (SELECT id FROM categories QUALIFY count(*) OVER (PARTITION BY url) > 1)
    UNION ALL SELECT 'products', 'url', 'unique', count(*)
        FROM (SELECT id FROM products QUALIFY count(*) OVER (PARTITION BY url) > 1)
    UNION ALL SELECT 'product_specs', 'spec_key', 'unique', count(*)
        FROM (SELECT id FROM product_specs QUALIFY count(*) OVER (PARTITION BY product_id, spec_key) > 1)
)
SELECT * FROM checks
