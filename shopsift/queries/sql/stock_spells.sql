WITH records AS (
    SELECT DISTINCT
        record_id, url, crawled_at,
        lower(regexp_replace(availability, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS stock_state
    FROM scraped_products
    WHERE stock_state <> ''
), placed AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY url ORDER BY crawled_at, record_id) AS place,
        row_number() OVER (PARTITION BY url, stock_state ORDER BY crawled_at, record_id) AS place_in_state
    FROM records
)
SELECT
    url,
    row_number() OVER (PARTITION BY url ORDER BY min(place)) AS spell_no,
    stock_state,
    min(crawled_at) AS started_at,
    max(crawled_at) AS last_seen_at,
    lead(min(crawled_at)) OVER (PARTITION BY url ORDER BY min(place)) AS ended_at,
    count(*) AS records
FROM placed
GROUP BY url, stock_state, place - place_in_state
