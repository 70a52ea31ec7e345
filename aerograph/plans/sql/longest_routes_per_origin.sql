-- Outbound routes to other airports dense-ranked by distance per origin, ranks 1 to 3.
WITH ap AS (SELECT id, code FROM graph_vertices WHERE labelV = 'airport'),
r AS (SELECT id, src, dst, dist,
             CAST(dense_rank() OVER (PARTITION BY src ORDER BY dist DESC) AS INT) AS rank
      FROM graph_edges
      WHERE labelE = 'route' AND src IN (SELECT id FROM ap) AND dst IN (SELECT id FROM ap)
        AND src <> dst AND dist IS NOT NULL)
SELECT r.src AS origin_id, r.id AS edge_id, r.dst AS dest_id, ap.code AS dest_code, r.dist, r.rank
FROM r JOIN ap ON r.dst = ap.id WHERE r.rank <= 3
