-- Direct connections into the code carried by vertex 101, from any airport.
SELECT a.code AS airportCode, a.lat AS latitude, a.lon AS longitude, b.code AS destAirportCode
FROM graph_edges e
JOIN graph_vertices a ON e.src = a.id
JOIN graph_vertices b ON e.dst = b.id
WHERE a.labelV = 'airport' AND b.labelV = 'airport' AND a.id <> b.id
  AND b.code = (SELECT code FROM graph_vertices WHERE id = 101)
