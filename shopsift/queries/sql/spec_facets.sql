WITH specs AS (
    SELECT
        p.category_id,
        s.product_id,
        lower(regexp_replace(s.spec_key, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS facet,
        lower(regexp_replace(s.spec_value, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS facet_value
    FROM product_specs s JOIN products p ON p.id = s.product_id
    WHERE p.category_id IS NOT NULL AND facet <> '' AND facet_value <> ''
), per_value AS (
    SELECT category_id, facet, facet_value, count(DISTINCT product_id) AS products FROM specs GROUP BY ALL
), per_facet AS (
    SELECT category_id, facet, count(DISTINCT product_id) AS facet_products FROM specs GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY category_id, facet ORDER BY products DESC, facet_value)::INT AS place
FROM per_value JOIN per_facet USING (category_id, facet)
QUALIFY place <= 5
