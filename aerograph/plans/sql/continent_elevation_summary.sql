-- Distinct airports per continent with elevation count, range and mean.
WITH m AS (SELECT DISTINCT c.id AS cid, c.desc AS continent, a.id AS aid, a.elev
           FROM graph_edges e JOIN graph_vertices c ON e.src = c.id JOIN graph_vertices a ON e.dst = a.id
           WHERE e.labelE = 'contains' AND c.labelV = 'continent' AND a.labelV = 'airport')
SELECT cid AS continent_id, continent, count(*) AS airports, count(elev) AS with_elev,
       min(elev) AS min_elev, max(elev) AS max_elev, avg(elev) AS avg_elev
FROM m GROUP BY cid, continent
