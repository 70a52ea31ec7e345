-- Row counts per vertex label and per edge label.
SELECT 'vertex' AS kind, labelV AS label, count(*) AS n FROM graph_vertices GROUP BY labelV
UNION ALL
SELECT 'edge', labelE, count(*) FROM graph_edges GROUP BY labelE
