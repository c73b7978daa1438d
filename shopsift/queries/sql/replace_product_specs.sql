WITH newest AS (
    SELECT url, specifications
    FROM scraped_products
    WHERE specifications IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY crawled_at DESC, record_id DESC) = 1
), entries AS (
    SELECT url, unnest(specifications) AS entry, generate_subscripts(specifications, 1) - 1 AS place FROM newest
)
SELECT url, entry.spec_key, entry.spec_value, entry.spec_group, place::INT AS position, 'scraped' AS origin
FROM entries
WHERE entry.spec_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url, entry.spec_key ORDER BY place) = 1
UNION ALL
SELECT p.url, s.spec_key, s.spec_value, s.spec_group, s.position, 'stored'
FROM product_specs s JOIN products p ON p.id = s.product_id
WHERE p.url NOT IN (SELECT url FROM newest)
