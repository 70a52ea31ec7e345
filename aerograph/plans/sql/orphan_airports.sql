-- Airports missing a continent parent or a country parent.
WITH ap AS (SELECT id, code FROM graph_vertices WHERE labelV = 'airport'),
par AS (SELECT e.dst AS aid, p.labelV AS kind FROM graph_edges e JOIN graph_vertices p ON e.src = p.id
        WHERE e.labelE = 'contains' AND p.labelV IN ('continent', 'country')),
f AS (SELECT ap.id, ap.code,
             EXISTS (SELECT 1 FROM par WHERE par.aid = ap.id AND par.kind = 'continent') AS has_continent,
             EXISTS (SELECT 1 FROM par WHERE par.aid = ap.id AND par.kind = 'country') AS has_country
      FROM ap)
SELECT * FROM f WHERE NOT has_continent OR NOT has_country
