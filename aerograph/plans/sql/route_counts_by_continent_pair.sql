-- Route edges counted per (origin continent, destination continent) pair of their airports.
WITH ap AS (SELECT id FROM graph_vertices WHERE labelV = 'airport'),
mem AS (SELECT DISTINCT e.dst AS aid, c.id AS cid, c.desc AS cname
        FROM graph_edges e JOIN graph_vertices c ON e.src = c.id
        WHERE e.labelE = 'contains' AND c.labelV = 'continent'),
r AS (SELECT src, dst, dist FROM graph_edges
      WHERE labelE = 'route' AND src IN (SELECT id FROM ap) AND dst IN (SELECT id FROM ap))
SELECT o.cname AS origin_continent, d.cname AS dest_continent, count(*) AS routes,
       CAST(sum(r.dist) AS BIGINT) AS dist_sum
FROM r JOIN mem o ON r.src = o.aid JOIN mem d ON r.dst = d.aid
GROUP BY 1, 2
