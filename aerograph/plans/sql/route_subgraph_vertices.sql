-- Route out- and in-degree of every vertex, counting only edges whose both ends exist.
WITH e AS (
  SELECT src, dst FROM graph_edges
  WHERE labelE = 'route' AND src IN (SELECT id FROM graph_vertices)
    AND dst IN (SELECT id FROM graph_vertices))
SELECT v.id, v.labelV,
       (SELECT count(*) FROM e WHERE e.src = v.id) AS out_routes,
       (SELECT count(*) FROM e WHERE e.dst = v.id) AS in_routes
FROM graph_vertices v
