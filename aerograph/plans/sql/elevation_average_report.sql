-- Lines of the elevation average report, numbered from 1 (means below 1e7 print as plain decimals).
WITH g AS (
  SELECT c.desc AS continent, a.country AS country, p.desc AS countryDesc, avg(a.elev) AS m
  FROM graph_edges e1 JOIN graph_edges e2 ON e1.dst = e2.dst
  JOIN graph_vertices a ON e1.dst = a.id
  JOIN graph_vertices c ON e1.src = c.id
  JOIN graph_vertices p ON e2.src = p.id
  WHERE e1.labelE = 'contains' AND e2.labelE = 'contains'
    AND a.labelV = 'airport' AND c.labelV = 'continent' AND p.labelV = 'country'
  GROUP BY 1, 2, 3)
SELECT 1 AS line_no, 'Countries elevations' AS line
UNION ALL SELECT 2, ''
UNION ALL SELECT 3, 'Continent ' || chr(9) || ' Country ' || chr(9) || ' CountryDescription ' || chr(9) || ' ElevationsAvg'
UNION ALL
SELECT CAST(3 + row_number() OVER (ORDER BY continent NULLS FIRST, country NULLS FIRST,
                                   countryDesc NULLS FIRST) AS INT),
       coalesce(continent, 'null') || chr(9) || coalesce(country, 'null') || chr(9)
       || coalesce(countryDesc, 'null') || chr(9) || coalesce(CAST(m AS VARCHAR), 'null')
FROM g
