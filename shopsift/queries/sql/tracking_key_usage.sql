WITH pieces AS (
    SELECT id, url, unnest(string_split(regexp_extract(url, '^[^?#]*\?([^#]*)', 1), '&')) AS piece FROM crawl_logs
)
SELECT
    regexp_extract(url, '^(?:[^:/?#]+:)?(?://([^/?#]*))?', 1) AS host,
    lower(split_part(piece, '=', 1)) AS tracking_key,
    count(DISTINCT url) AS urls,
    count(DISTINCT id) AS requests
FROM pieces
WHERE tracking_key IN (
    'utm_source', 'utm_medium', 'utm_campaign', 'utm_content', 'utm_term', 'fbclid', 'gclid', 'ref', 'referrer',
    'source', 'campaign', 'mc_cid', 'mc_eid', '_ga', '_gid', 'affiliate_id'
)
GROUP BY host, tracking_key
