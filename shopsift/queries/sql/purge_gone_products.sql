WITH last_requests AS (
    SELECT url, status_code
    FROM crawl_logs
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY crawled_at DESC NULLS LAST, id DESC) = 1
), assessed AS (
    SELECT
        id,
        url,
        url IN (SELECT url FROM last_requests WHERE status_code IN (404, 410)) AS deleted,
        (SELECT count(*) FROM product_specs WHERE product_id = products.id) AS specs,
        (SELECT count(*) FROM product_images WHERE product_id = products.id) AS images
    FROM products
)
SELECT
    id, url, deleted,
    if(deleted, specs, 0) AS specs_deleted,
    if(deleted, images, 0) AS images_deleted,
    if(deleted, 0, specs) AS specs_left,
    if(deleted, 0, images) AS images_left
FROM assessed
