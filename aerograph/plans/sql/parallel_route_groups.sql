-- Ordered airport pairs with two or more route edges.
WITH ap AS (SELECT id FROM graph_vertices WHERE labelV = 'airport')
SELECT src, dst, count(*) AS edges, min(dist) AS min_dist, max(dist) AS max_dist
FROM graph_edges
WHERE labelE = 'route' AND src IN (SELECT id FROM ap) AND dst IN (SELECT id FROM ap)
GROUP BY src, dst HAVING count(*) >= 2
