-- Route edge counts and distinct other-airport neighbours per airport.
WITH ap AS (SELECT id, code FROM graph_vertices WHERE labelV = 'airport'),
r AS (SELECT src, dst FROM graph_edges
      WHERE labelE = 'route' AND src IN (SELECT id FROM ap) AND dst IN (SELECT id FROM ap))
SELECT ap.id, ap.code,
  (SELECT count(*) FROM r WHERE r.src = ap.id) AS out_routes,
  (SELECT count(*) FROM r WHERE r.dst = ap.id) AS in_routes,
  (SELECT count(DISTINCT r.dst) FROM r WHERE r.src = ap.id AND r.dst <> ap.id) AS out_airports,
  (SELECT count(DISTINCT r.src) FROM r WHERE r.dst = ap.id AND r.src <> ap.id) AS in_airports
FROM ap
