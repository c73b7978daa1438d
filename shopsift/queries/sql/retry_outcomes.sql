WITH RECURSIVE attempts AS (
    SELECT
        session_id,
        url,
        row_number() OVER in_order AS attempt_no,
        coalesce(status_code BETWEEN 200 AND 299, false) AS ok,
        coalesce(lead(crawled_at) OVER in_order <= crawled_at + INTERVAL 60 SECONDS, false) AS is_followed
    FROM (SELECT DISTINCT * FROM crawl_logs WHERE crawled_at IS NOT NULL)
    WINDOW in_order AS (PARTITION BY session_id, url ORDER BY crawled_at, id)
), counted AS (
    SELECT *, 1 AS try_no FROM attempts WHERE attempt_no = 1
    UNION ALL
    SELECT a.*, if(c.ok OR c.try_no = 3 OR NOT c.is_followed, 1, c.try_no + 1)
    FROM counted c JOIN attempts a ON a.session_id = c.session_id AND a.url = c.url AND a.attempt_no = c.attempt_no + 1
)
SELECT
    session_id,
    count(*) AS attempts,
    count(*) FILTER (try_no = 1) AS requests,
    count(*) FILTER (ok AND try_no = 1) AS first_try,
    count(*) FILTER (ok AND try_no > 1) AS recovered,
    count(*) FILTER (NOT ok AND try_no = 3) AS exhausted,
    count(*) FILTER (NOT ok AND try_no < 3 AND NOT is_followed) AS abandoned
FROM counted
GROUP BY session_id
