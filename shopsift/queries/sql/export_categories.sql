SELECT
    id, name, url, slug, parent_id, level, breadcrumb_path, is_active,
    replace(strftime(created_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS created_at,
    row_number() OVER (ORDER BY level NULLS FIRST, name, id) AS row_no
FROM categories
