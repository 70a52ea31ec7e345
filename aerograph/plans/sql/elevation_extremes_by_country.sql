-- Highest and lowest airports per own country code, ties included.
WITH a AS (SELECT id, code, country, elev FROM graph_vertices
           WHERE labelV = 'airport' AND country IS NOT NULL AND elev IS NOT NULL),
x AS (SELECT country, max(elev) AS hi, min(elev) AS lo FROM a GROUP BY country)
SELECT a.country, 'highest' AS side, a.id, a.code, a.elev FROM a JOIN x USING (country) WHERE a.elev = x.hi
UNION ALL
SELECT a.country, 'lowest', a.id, a.code, a.elev FROM a JOIN x USING (country) WHERE a.elev = x.lo
