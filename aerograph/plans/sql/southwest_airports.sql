-- Airports with strictly negative latitude and longitude.
SELECT id, code, lat, lon FROM graph_vertices
WHERE labelV = 'airport' AND lat < 0 AND lon < 0
