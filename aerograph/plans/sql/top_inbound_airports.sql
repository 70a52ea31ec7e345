-- Airports dense-ranked by inbound route edges from other airports, ranks 1 to 10.
WITH ap AS (SELECT id, code FROM graph_vertices WHERE labelV = 'airport'),
c AS (SELECT dst AS id, count(*) AS in_routes FROM graph_edges
      WHERE labelE = 'route' AND src IN (SELECT id FROM ap) AND dst IN (SELECT id FROM ap)
        AND src <> dst
      GROUP BY dst),
r AS (SELECT id, in_routes, CAST(dense_rank() OVER (ORDER BY in_routes DESC) AS INT) AS rank FROM c)
SELECT r.id, ap.code, r.in_routes, r.rank FROM r JOIN ap ON r.id = ap.id WHERE r.rank <= 10
