WITH observed AS (
    SELECT
        product_id,
        epoch_us(recorded_at) AS micros,
        row_number() OVER in_order > 1 AND (
            price_regular IS DISTINCT FROM lag(price_regular) OVER in_order
            OR price_promo IS DISTINCT FROM lag(price_promo) OVER in_order
            OR discount_percent IS DISTINCT FROM lag(discount_percent) OVER in_order
        ) AS is_change
    FROM price_history
    WHERE recorded_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY product_id ORDER BY recorded_at, id)
), activity AS (
    SELECT
        product_id AS id,
        count(*) FILTER (is_change) AS changes,
        (max(micros) - min(micros)) / 86400e6 AS span,
        ((SELECT max(micros) FROM observed) - max(micros)) / 86400e6 AS idle
    FROM observed
    GROUP BY product_id
), scored AS (
    SELECT
        id,
        regexp_extract(url, '^(?:[^:/?#]+:)?(?://([^/?#]*))?', 1) AS host,
        changes,
        (changes + 1) * idle / (span + 1) AS score
    FROM products LEFT JOIN activity USING (id)
)
SELECT *, row_number() OVER (PARTITION BY host ORDER BY score DESC NULLS FIRST, id)::INT AS place
FROM scored
QUALIFY place <= 1000
