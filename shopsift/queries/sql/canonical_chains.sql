WITH RECURSIVE chains(id, url, verdict, final_id, hops) AS (
    SELECT id, url, if(coalesce(canonical_url, '') IN ('', url), 'ok', 'dangling'), id, 0
    FROM products p
    WHERE NOT EXISTS (SELECT 1 FROM products target WHERE target.url = p.canonical_url AND target.id <> p.id)
    UNION ALL
    SELECT p.id, p.url, chains.verdict, chains.final_id, chains.hops + 1
    FROM chains JOIN products p ON p.canonical_url = chains.url AND p.id <> chains.id
)
SELECT id, coalesce(verdict, 'loop') AS verdict, final_id, hops FROM products LEFT JOIN chains USING (id)
