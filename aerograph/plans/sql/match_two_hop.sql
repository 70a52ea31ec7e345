-- Ordered pairs of route edges between airports sharing the middle vertex.
WITH ap AS (SELECT id FROM graph_vertices WHERE labelV = 'airport'),
r AS (SELECT id, src, dst FROM graph_edges
      WHERE labelE = 'route' AND src IN (SELECT id FROM ap) AND dst IN (SELECT id FROM ap))
SELECT e.id AS e_id, e2.id AS e2_id, e.src AS a_id, e.dst AS b_id, e2.dst AS c_id
FROM r e JOIN r e2 ON e.dst = e2.src
