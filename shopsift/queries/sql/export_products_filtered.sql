SELECT
    p.id,
    row_number() OVER (ORDER BY p.crawled_at DESC NULLS LAST, p.url)::INT AS row_no,
    p.name,
    p.url,
    c.name AS category_name,
    (
        SELECT coalesce(string_agg(concat(spec_key, ': ', spec_value), '; ' ORDER BY s.position NULLS LAST, s.id), '')
        FROM product_specs s WHERE s.product_id = p.id
    ) AS specifications,
    (
        SELECT coalesce(string_agg(image_url, '; ' ORDER BY i.position NULLS LAST, i.id), '')
        FROM product_images i WHERE i.product_id = p.id
    ) AS image_urls,
    coalesce(replace(strftime(p.crawled_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', ''), '') AS crawled_at
FROM products p JOIN categories c ON c.id = p.category_id
WHERE contains(lower(c.name), 'máy')
QUALIFY row_no <= 20
