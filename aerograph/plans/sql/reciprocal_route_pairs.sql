-- Airport pairs x < y with route edges in both directions, and the edge counts each way.
WITH ap AS (SELECT id, code FROM graph_vertices WHERE labelV = 'airport'),
r AS (SELECT src, dst FROM graph_edges
      WHERE labelE = 'route' AND src IN (SELECT id FROM ap) AND dst IN (SELECT id FROM ap)
        AND src <> dst),
p AS (SELECT least(src, dst) AS x_id, greatest(src, dst) AS y_id,
             count(*) FILTER (WHERE src < dst) AS forward,
             count(*) FILTER (WHERE src > dst) AS backward
      FROM r GROUP BY 1, 2)
SELECT p.x_id, x.code AS x_code, p.y_id, y.code AS y_code, p.forward, p.backward
FROM p JOIN ap x ON p.x_id = x.id JOIN ap y ON p.y_id = y.id
WHERE p.forward > 0 AND p.backward > 0
