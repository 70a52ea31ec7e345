-- Origins of one-stop itineraries into SEA that have no direct edge into SEA.
WITH ap AS (SELECT id, code FROM graph_vertices WHERE labelV = 'airport'),
one AS (
  SELECT a.id, a.code, count(*) AS itineraries
  FROM graph_edges e1
  JOIN graph_edges e2 ON e1.dst = e2.src
  JOIN ap a ON e1.src = a.id JOIN ap b ON e1.dst = b.id JOIN ap c ON e2.dst = c.id
  WHERE e1.labelE = 'route' AND e2.labelE = 'route' AND c.code = 'SEA'
    AND a.id <> b.id AND a.id <> c.id AND b.id <> c.id
  GROUP BY a.id, a.code)
SELECT * FROM one
WHERE NOT EXISTS (
  SELECT 1 FROM graph_edges e JOIN ap c ON e.dst = c.id
  WHERE e.src = one.id AND c.code = 'SEA' AND c.id <> one.id)
