-- One-stop routes into SEA: ordered pairs of route edges a->b->c, pairwise distinct ids.
SELECT a.code AS airportCode, a.lat AS latitude, a.lon AS longitude,
       b.code AS stepAirportCode, c.code AS destAirportCode
FROM graph_edges e1
JOIN graph_edges e2 ON e1.dst = e2.src
JOIN graph_vertices a ON e1.src = a.id
JOIN graph_vertices b ON e1.dst = b.id
JOIN graph_vertices c ON e2.dst = c.id
WHERE e1.labelE = 'route' AND e2.labelE = 'route'
  AND a.labelV = 'airport' AND b.labelV = 'airport' AND c.labelV = 'airport'
  AND c.code = 'SEA' AND a.id <> b.id AND a.id <> c.id AND b.id <> c.id
