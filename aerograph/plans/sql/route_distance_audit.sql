-- Route edges between located airports whose distance is missing or off the haversine distance.
WITH ap AS (SELECT id, lat, lon FROM graph_vertices
            WHERE labelV = 'airport' AND lat IS NOT NULL AND lon IS NOT NULL),
j AS (SELECT e.id, e.src, e.dst, e.dist,
             2 * 3958.8 * asin(sqrt(pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat))
                 * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2))) AS gc_miles
      FROM graph_edges e JOIN ap a ON e.src = a.id JOIN ap b ON e.dst = b.id
      WHERE e.labelE = 'route'
        AND e.src IN (SELECT id FROM graph_vertices WHERE labelV = 'airport')
        AND e.dst IN (SELECT id FROM graph_vertices WHERE labelV = 'airport'))
SELECT id, src, dst, dist, gc_miles FROM j
WHERE dist IS NULL OR abs(dist - gc_miles) > 0.02 * gc_miles + 1
