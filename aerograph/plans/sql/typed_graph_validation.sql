-- Integrity violations of the typed graph tables.
SELECT 'vertex_required_null' AS "check", id AS subject FROM graph_vertices
WHERE id IS NULL OR labelV IS NULL OR type IS NULL
UNION ALL
SELECT 'vertex_id_repeated', id FROM graph_vertices WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'edge_required_null', id FROM graph_edges
WHERE id IS NULL OR src IS NULL OR dst IS NULL OR labelE IS NULL
UNION ALL
SELECT 'edge_id_repeated', id FROM graph_edges WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'dangling_src', id FROM graph_edges WHERE src NOT IN (SELECT id FROM graph_vertices WHERE id IS NOT NULL)
UNION ALL
SELECT 'dangling_dst', id FROM graph_edges WHERE dst NOT IN (SELECT id FROM graph_vertices WHERE id IS NOT NULL)
