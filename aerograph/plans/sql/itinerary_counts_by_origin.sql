-- Direct (any label) and one-stop (route, route) itineraries into SEA per origin airport.
WITH ap AS (SELECT id, code FROM graph_vertices WHERE labelV = 'airport'),
sea AS (SELECT id FROM ap WHERE code = 'SEA'),
direct AS (
  SELECT e.src AS id, count(*) AS n FROM graph_edges e
  JOIN ap a ON e.src = a.id JOIN sea c ON e.dst = c.id
  WHERE e.src <> e.dst GROUP BY e.src),
one AS (
  SELECT e1.src AS id, count(*) AS n FROM graph_edges e1
  JOIN graph_edges e2 ON e1.dst = e2.src
  JOIN ap a ON e1.src = a.id JOIN ap b ON e1.dst = b.id JOIN sea c ON e2.dst = c.id
  WHERE e1.labelE = 'route' AND e2.labelE = 'route'
    AND a.id <> b.id AND a.id <> c.id AND b.id <> c.id
  GROUP BY e1.src)
SELECT ap.id, ap.code, coalesce(direct.n, 0) AS direct, coalesce(one.n, 0) AS one_stop
FROM ap LEFT JOIN direct ON ap.id = direct.id LEFT JOIN one ON ap.id = one.id
WHERE direct.n IS NOT NULL OR one.n IS NOT NULL
