-- Direct connections into SEA from any airport: one row per edge of any label.
SELECT a.code AS airportCode, a.lat AS latitude, a.lon AS longitude, b.code AS destAirportCode
FROM graph_edges e
JOIN graph_vertices a ON e.src = a.id
JOIN graph_vertices b ON e.dst = b.id
WHERE a.labelV = 'airport' AND b.labelV = 'airport' AND b.code = 'SEA' AND a.id <> b.id
