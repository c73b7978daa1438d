WITH requests AS (
    SELECT
        *,
        coalesce(status_code IS NULL OR status_code NOT BETWEEN 200 AND 299 OR error_message <> '', false) AS failed,
        row_number() OVER (PARTITION BY url ORDER BY crawled_at DESC NULLS LAST, id DESC) AS age
    FROM (SELECT DISTINCT * FROM crawl_logs)
)
SELECT
    url,
    count(*) AS errors,
    count(DISTINCT session_id) AS sessions,
    first(status_code ORDER BY age) AS last_status,
    first(error_message ORDER BY age) AS last_error,
    first(crawled_at ORDER BY age) AS last_error_at,
    min(age) > 1 AS recovered
FROM requests
WHERE failed
GROUP BY url
