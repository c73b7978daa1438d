WITH RECURSIVE paths AS (
    SELECT id, name AS path FROM categories WHERE parent_id IS NULL
    UNION ALL
    SELECT c.id, p.path || ' > ' || c.name FROM categories c JOIN paths p ON c.parent_id = p.id
)
SELECT
    products.id,
    category_id,
    category_path AS old_path,
    coalesce(path, category_path) AS category_path
FROM products
LEFT JOIN paths ON paths.id = category_id
