-- Airports with more than one (continent edge, country edge) membership.
WITH ap AS (SELECT id, code FROM graph_vertices WHERE labelV = 'airport'),
par AS (SELECT e.dst AS aid, p.id AS pid, p.labelV AS kind FROM graph_edges e
        JOIN graph_vertices p ON e.src = p.id
        WHERE e.labelE = 'contains' AND p.labelV IN ('continent', 'country')),
c AS (SELECT aid, count(*) AS ce, count(DISTINCT pid) AS continents FROM par WHERE kind = 'continent' GROUP BY aid),
k AS (SELECT aid, count(*) AS ke, count(DISTINCT pid) AS countries FROM par WHERE kind = 'country' GROUP BY aid)
SELECT ap.id, ap.code, c.ce * k.ke AS memberships, c.continents, k.countries
FROM ap JOIN c ON c.aid = ap.id JOIN k ON k.aid = ap.id
WHERE c.ce * k.ke > 1
