WITH parts AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
        regexp_extract(
            lower(coalesce(url, 'about:blank')),
            '^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?([^/?#:]*)([^/?#]*)([^?#]*)\??([^#]*)',
            ['host', 'port', 'path', 'query']
        ) AS url
    FROM pages
), captures AS (
    SELECT page_id, payload_bytes, payload_digest,
        nullif(if(payload_bytes >= 1000, max(page_id) OVER (PARTITION BY payload_digest), NULL), page_id) AS refers_to,
        array_to_string(list_reverse(string_split(url.host, '.')), ',') || if(url.port IN (':80', ':443'), '', url.port)
            || ')/' || trim(url.path, '/')
            || if(url.query = '', '', '?' || array_to_string(list_sort(string_split(url.query, '&')), '&')) AS url_key
    FROM parts
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to,
    url_key, row_number() OVER (ORDER BY url_key, page_id) - 1 AS position, row_number() OVER history AS capture_no,
    payload_digest != lag(payload_digest) OVER history AS changed
FROM captures
WINDOW history AS (PARTITION BY url_key ORDER BY page_id)
