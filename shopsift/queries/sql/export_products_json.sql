WITH specs AS (
    SELECT
        product_id,
        list({'key': spec_key, 'value': spec_value, 'group': spec_group} ORDER BY s.position NULLS LAST, id) AS entries
    FROM product_specs s GROUP BY product_id
), pictures AS (
    SELECT
        product_id,
        list(
            {'url': image_url, 'alt': alt, 'position': i.position, 'is_primary': is_primary}
            ORDER BY i.position NULLS LAST, id
        ) AS entries
    FROM product_images i GROUP BY product_id
)
SELECT
    p.id, p.name, brand, model, product_code, p.url, p.canonical_url, p.slug,
    CASE WHEN c.id IS NOT NULL THEN {'id': c.id, 'name': c.name, 'url': c.url} END AS category,
    category_path,
    struct_pack(price_regular, price_promo, discount_percent) AS pricing,
    struct_pack(short_desc, full_desc_html) AS descriptions,
    availability, warranty_info, shipping_info,
    struct_pack(rating_avg, rating_count, review_count) AS rating,
    struct_pack(meta_title, meta_desc) AS seo,
    coalesce(specs.entries, []) AS specifications,
    coalesce(pictures.entries, []) AS images,
    {
        'first_seen_at': replace(strftime(first_seen_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', ''),
        'last_seen_at': replace(strftime(last_seen_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', ''),
        'crawled_at': replace(strftime(crawled_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
    } AS timestamps
FROM products p
LEFT JOIN categories c ON c.id = p.category_id
LEFT JOIN specs ON specs.product_id = p.id
LEFT JOIN pictures ON pictures.product_id = p.id
