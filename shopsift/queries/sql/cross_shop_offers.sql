WITH offered AS (
    SELECT
        lower(regexp_replace(brand, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS brand_key,
        lower(regexp_replace(product_code, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS code_key,
        regexp_extract(url, '^(?:[^:/?#]+:)?(?://([^/?#]*))?', 1) AS host,
        coalesce(price_promo, price_regular) AS price,
        url
    FROM products
)
SELECT
    brand_key,
    code_key,
    count(*) AS offers,
    count(DISTINCT host) AS shops,
    min(price) AS min_price,
    median(price) AS median_price,
    max(price) AS max_price,
    first(url ORDER BY price, url) AS cheapest_url
FROM offered
WHERE brand_key <> '' AND code_key <> '' AND price > 0
GROUP BY brand_key, code_key
HAVING shops >= 2
