SELECT
    fetch_id, site_id, url,
    fetched_at::DATE AS fetch_date,
    count(*) AS copies,
    length(html)::INT AS chars,
    CASE
        WHEN html IS NULL OR regexp_full_match(html, '[\s\v\x85\pZ]*') THEN 'empty'
        WHEN NOT contains(html, '<') THEN 'not_html'
        WHEN length(url) > 500 THEN 'long_url'
        ELSE 'ok'
    END AS verdict
FROM fetched_pages
GROUP BY ALL
