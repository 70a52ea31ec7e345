-- One-stop itineraries into SEA and distinct origins per stop airport.
WITH ap AS (SELECT id, code FROM graph_vertices WHERE labelV = 'airport')
SELECT b.id AS stop_id, b.code AS stop_code, count(*) AS itineraries,
       count(DISTINCT a.id) AS origins
FROM graph_edges e1
JOIN graph_edges e2 ON e1.dst = e2.src
JOIN ap a ON e1.src = a.id JOIN ap b ON e1.dst = b.id JOIN ap c ON e2.dst = c.id
WHERE e1.labelE = 'route' AND e2.labelE = 'route' AND c.code = 'SEA'
  AND a.id <> b.id AND a.id <> c.id AND b.id <> c.id
GROUP BY b.id, b.code
