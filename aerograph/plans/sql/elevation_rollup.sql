-- Membership counts and mean elevation by continent and airport country, with subtotals.
WITH m AS (
  SELECT c.desc AS continent, a.country AS country, a.elev AS elev
  FROM graph_edges e1 JOIN graph_edges e2 ON e1.dst = e2.dst
  JOIN graph_vertices a ON e1.dst = a.id
  JOIN graph_vertices c ON e1.src = c.id
  JOIN graph_vertices p ON e2.src = p.id
  WHERE e1.labelE = 'contains' AND e2.labelE = 'contains'
    AND a.labelV = 'airport' AND c.labelV = 'continent' AND p.labelV = 'country')
SELECT CASE grouping(continent, country) WHEN 0 THEN 'country' WHEN 1 THEN 'continent' ELSE 'all' END
         AS level,
       continent, country, count(*) AS memberships, avg(elev) AS avg_elev
FROM m GROUP BY ROLLUP (continent, country)
