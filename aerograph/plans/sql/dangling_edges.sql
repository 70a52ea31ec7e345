-- Edges whose src or dst matches no vertex id.
SELECT id, src, dst, labelE,
       src NOT IN (SELECT id FROM graph_vertices) AS missing_src,
       dst NOT IN (SELECT id FROM graph_vertices) AS missing_dst
FROM graph_edges
WHERE src NOT IN (SELECT id FROM graph_vertices) OR dst NOT IN (SELECT id FROM graph_vertices)
