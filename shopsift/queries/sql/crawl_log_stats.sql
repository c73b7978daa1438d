SELECT
    session_id,
    count(*) AS requests,
    count(DISTINCT url) AS urls,
    count(*) FILTER (status_code // 100 = 2) AS status_2xx,
    count(*) FILTER (status_code // 100 = 3) AS status_3xx,
    count(*) FILTER (status_code // 100 = 4) AS status_4xx,
    count(*) FILTER (status_code // 100 = 5) AS status_5xx,
    count(*) FILTER (status_code IS NULL OR status_code NOT BETWEEN 200 AND 599) AS status_other,
    count(*) FILTER (status_code IS NULL OR status_code NOT BETWEEN 200 AND 299 OR error_message <> '') AS errors,
    avg(response_time) AS mean_response,
    max(response_time) AS max_response,
    min(crawled_at) AS started_at,
    max(crawled_at) AS ended_at
FROM (SELECT DISTINCT * FROM crawl_logs)
GROUP BY session_id
