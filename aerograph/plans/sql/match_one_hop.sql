-- Every edge with both endpoint vertices.
SELECT e.id AS e_id, a.id AS a_id, a.labelV AS a_label, a.code AS a_code,
       b.id AS b_id, b.labelV AS b_label, b.code AS b_code, e.labelE
FROM graph_edges e JOIN graph_vertices a ON e.src = a.id JOIN graph_vertices b ON e.dst = b.id
