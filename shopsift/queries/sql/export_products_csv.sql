SELECT
    p.id,
    p.name,
    coalesce(p.brand, '') AS brand,
    coalesce(p.model, '') AS model,
    coalesce(p.product_code, '') AS product_code,
    p.url,
    coalesce(c.name, '') AS category_name,
    coalesce(p.category_path, '') AS category_path,
    p.price_regular,
    p.price_promo,
    p.discount_percent,
    coalesce(p.availability, '') AS availability,
    coalesce(p.warranty_info, '') AS warranty_info,
    p.rating_avg,
    p.review_count,
    coalesce(p.short_desc, '') AS short_desc,
    (
        SELECT coalesce(string_agg(concat(spec_key, ': ', spec_value), '; ' ORDER BY s.position NULLS LAST, s.id), '')
        FROM product_specs s WHERE s.product_id = p.id
    ) AS specifications,
    (
        SELECT coalesce(string_agg(image_url, '; ' ORDER BY i.position NULLS LAST, i.id), '')
        FROM product_images i WHERE i.product_id = p.id
    ) AS image_urls,
    coalesce(replace(strftime(p.crawled_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', ''), '') AS crawled_at
FROM products p LEFT JOIN categories c ON c.id = p.category_id
