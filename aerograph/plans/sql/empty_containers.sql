-- Continents and countries with no contains edge into an airport.
SELECT v.id, v.labelV, v.code, v.desc FROM graph_vertices v
WHERE v.labelV IN ('continent', 'country')
  AND NOT EXISTS (SELECT 1 FROM graph_edges e JOIN graph_vertices a ON e.dst = a.id
                  WHERE e.src = v.id AND e.labelE = 'contains' AND a.labelV = 'airport')
