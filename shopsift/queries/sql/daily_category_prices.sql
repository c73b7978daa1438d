WITH closing AS (
    SELECT product_id, recorded_at::DATE AS observed_on, coalesce(price_promo, price_regular) AS price
    FROM price_history
    WHERE recorded_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, recorded_at::DATE ORDER BY recorded_at DESC, id DESC) = 1
), tracked AS (
    SELECT product_id, unnest(generate_series(min(observed_on), max(observed_on), INTERVAL 1 DAY))::DATE AS price_date
    FROM closing
    GROUP BY product_id
)
SELECT
    p.category_id,
    price_date,
    count(*) AS products,
    min(price) AS min_price,
    avg(price) AS mean_price,
    median(price) AS median_price
FROM tracked
ASOF JOIN closing ON closing.product_id = tracked.product_id AND observed_on <= price_date
JOIN products p ON p.id = tracked.product_id
WHERE price IS NOT NULL
GROUP BY ALL
