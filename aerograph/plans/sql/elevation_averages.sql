-- Mean elevation per (continent desc, airport country, country desc) membership group.
SELECT c.desc AS continent, a.country AS country, p.desc AS countryDesc,
       avg(a.elev) AS elevationsAvg
FROM graph_edges e1 JOIN graph_edges e2 ON e1.dst = e2.dst
JOIN graph_vertices a ON e1.dst = a.id
JOIN graph_vertices c ON e1.src = c.id
JOIN graph_vertices p ON e2.src = p.id
WHERE e1.labelE = 'contains' AND e2.labelE = 'contains'
  AND a.labelV = 'airport' AND c.labelV = 'continent' AND p.labelV = 'country'
GROUP BY 1, 2, 3
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST
