WITH newest AS (
    SELECT url, images
    FROM scraped_products
    WHERE images IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY crawled_at DESC, record_id DESC) = 1
), entries AS (
    SELECT url, unnest(images) AS entry, generate_subscripts(images, 1) AS place FROM newest
), kept AS (
    SELECT url, place, entry.image_url, entry.alt, entry.position, entry.is_primary, 'scraped' AS origin
    FROM entries
    WHERE entry.image_url IS NOT NULL
    UNION ALL
    SELECT p.url, i.id, i.image_url, i.alt, i.position, i.is_primary, 'stored'
    FROM product_images i JOIN products p ON p.id = i.product_id
    WHERE p.url NOT IN (SELECT url FROM newest)
)
SELECT url, (row_number() OVER (PARTITION BY url ORDER BY place) - 1)::INT AS image_no, * EXCLUDE (url, place)
FROM kept
