WITH recent AS (
    SELECT url, name, crawled_at FROM products ORDER BY crawled_at DESC NULLS LAST, url LIMIT 5
)
SELECT
    (SELECT count(*) FROM products) AS total_products,
    (SELECT count(*) FROM categories) AS total_categories,
    coalesce(list(url ORDER BY crawled_at DESC NULLS LAST, url), []) AS recent_urls,
    coalesce(list(left(name, 60) || '...' ORDER BY crawled_at DESC NULLS LAST, url), []) AS recent_names
FROM recent
