-- Route edges between different airports grouped by the airports' own country codes.
WITH ap AS (SELECT id, country FROM graph_vertices WHERE labelV = 'airport')
SELECT a.country AS origin_country, b.country AS dest_country, count(*) AS routes,
       count(DISTINCT (e.src, e.dst)) AS airport_pairs, avg(e.dist) AS avg_dist
FROM graph_edges e JOIN ap a ON e.src = a.id JOIN ap b ON e.dst = b.id
WHERE e.labelE = 'route' AND e.src <> e.dst
GROUP BY 1, 2
