WITH RECURSIVE subtree(id, member) AS (
    SELECT id, id FROM categories
    UNION
    SELECT subtree.id, child.id FROM subtree JOIN categories child ON child.parent_id = subtree.member
), offers AS (
    SELECT
        category_id,
        nullif(lower(regexp_replace(brand, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), '') AS brand,
        coalesce(price_promo, price_regular) AS price
    FROM products
)
SELECT
    id,
    count(DISTINCT member) AS subtree_size,
    count(*) FILTER (category_id = id) AS own_products,
    count(category_id) AS all_products,
    count(DISTINCT brand) AS brands,
    min(price) AS min_price,
    avg(price) AS mean_price,
    max(price) AS max_price
FROM subtree LEFT JOIN offers ON category_id = member
GROUP BY id
