-- Distinct (airport, containing country vertex) pairs whose country codes differ, null-safe.
SELECT DISTINCT a.id AS airport_id, a.code, a.country AS airport_country,
       p.id AS country_id, p.code AS country_code, p.desc AS country_desc
FROM graph_edges e JOIN graph_vertices p ON e.src = p.id JOIN graph_vertices a ON e.dst = a.id
WHERE e.labelE = 'contains' AND p.labelV = 'country' AND a.labelV = 'airport'
  AND a.country IS DISTINCT FROM p.code
