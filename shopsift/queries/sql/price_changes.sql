WITH observed AS (
    SELECT
        *,
        row_number() OVER in_order AS place,
        count(*) OVER (PARTITION BY product_id) AS total,
        place = 1
            OR price_regular IS DISTINCT FROM lag(price_regular) OVER in_order
            OR price_promo IS DISTINCT FROM lag(price_promo) OVER in_order
            OR discount_percent IS DISTINCT FROM lag(discount_percent) OVER in_order AS is_change
    FROM price_history
    WHERE recorded_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY product_id ORDER BY recorded_at, id)
)
SELECT
    id, product_id, price_regular, price_promo, discount_percent,
    recorded_at AS valid_from,
    lead(recorded_at) OVER by_place AS valid_to,
    coalesce(lead(place) OVER by_place, total + 1) - place AS observations
FROM observed
WHERE is_change
WINDOW by_place AS (PARTITION BY product_id ORDER BY place)
