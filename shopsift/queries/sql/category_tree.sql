WITH RECURSIVE placed(id, verdict, id_path) AS (
    SELECT id, if(parent_id IS NULL, 'ok', 'orphan'), [id]
    FROM categories
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT id FROM categories)
    UNION ALL
    SELECT child.id, placed.verdict, list_append(placed.id_path, child.id)
    FROM placed JOIN categories child ON child.parent_id = placed.id
)
SELECT
    c.id,
    coalesce(verdict, 'cycle') AS verdict,
    id_path[1] AS root_id,
    (len(id_path) - 1)::INT AS depth,
    id_path,
    (SELECT count(*) FROM categories child WHERE child.parent_id = c.id AND child.id <> c.id) AS children
FROM categories c LEFT JOIN placed ON placed.id = c.id
