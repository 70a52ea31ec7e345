-- Ordered pairs of contains edges (ends existing) into the same vertex.
WITH c AS (SELECT id, src, dst FROM graph_edges
           WHERE labelE = 'contains' AND src IN (SELECT id FROM graph_vertices)
             AND dst IN (SELECT id FROM graph_vertices))
SELECT e1.id AS e1_id, e2.id AS e2_id, e1.src AS c_id, e2.src AS p_id, e1.dst AS a_id
FROM c e1 JOIN c e2 ON e1.dst = e2.dst
