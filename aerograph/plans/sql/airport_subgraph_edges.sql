-- Edges of any label whose both endpoints are airport vertices.
SELECT e.id, e.src, e.dst, e.labelE, e.dist FROM graph_edges e
WHERE e.src IN (SELECT id FROM graph_vertices WHERE labelV = 'airport')
  AND e.dst IN (SELECT id FROM graph_vertices WHERE labelV = 'airport')
