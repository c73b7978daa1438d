WITH paths AS (
    SELECT DISTINCT
        url,
        lower(url) AS lowered,
        regexp_replace(regexp_extract(lowered, '^(?:[^:/?#]+:)?(?://[^/?#]*)?([^?#]*)', 1), ';[^/]*$', '') AS path
    FROM crawl_logs
), pieces AS (
    SELECT
        *,
        regexp_extract_all(path, '[^/]+') AS segments,
        regexp_matches(lowered, 'javascript:|mailto:|tel:|/khuyen-mai|/tin-tuc|/huong-dan|/lien-he|/chuong-trinh')
            AS barred
    FROM paths
)
SELECT
    url,
    NOT barred
        AND NOT regexp_matches(lowered, '#|/gio-hang|/thanh-toan|/dang-nhap|/dang-ky|/flashsale|\.html|utm_|\?g=')
        AND (len(segments) = 2 OR (len(segments) = 1 AND length(segments[1]) > 2)) AS is_category,
    NOT barred
        AND NOT contains(lowered, '/bang-gia')
        AND (len(segments) >= 2 OR ends_with(path, '.html') OR contains(path, 'sp')) AS is_product,
    len(string_split(path, '/')) > 2 OR regexp_matches(path, '\.html|sp|product|item') AS is_featured
FROM pieces
