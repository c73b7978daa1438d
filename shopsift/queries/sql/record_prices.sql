WITH stored AS (
    SELECT url, recorded_at, h.price_regular, h.price_promo, h.discount_percent
    FROM price_history h
    JOIN products p ON p.id = product_id
), added AS (
    SELECT url, crawled_at AS recorded_at, price_regular, price_promo, discount_percent
    FROM scraped_products
    WHERE coalesce(price_promo, price_regular) IS NOT NULL
    EXCEPT
    SELECT * FROM stored
)
SELECT *, false AS is_new FROM stored
UNION ALL
SELECT *, true FROM added
