WITH observed AS (
    SELECT id, product_id, recorded_at, coalesce(price_promo, price_regular) AS price
    FROM price_history
    WHERE recorded_at IS NOT NULL AND price > 0
)
SELECT
    *,
    min(price) OVER (
        PARTITION BY product_id ORDER BY recorded_at
        RANGE BETWEEN INTERVAL 720 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    ) AS prior_low,
    100 * (prior_low - price) / prior_low AS drop_percent
FROM observed
QUALIFY price * 10 <= prior_low * 9
