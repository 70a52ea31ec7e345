-- Codes carried by two or more airports, with their sorted ids.
SELECT code, count(*) AS airports, list(id ORDER BY id) AS ids, count(DISTINCT country) AS countries
FROM graph_vertices WHERE labelV = 'airport' AND code IS NOT NULL
GROUP BY code HAVING count(*) >= 2
