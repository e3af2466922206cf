-- Row counts of the graph per element, table and label.
SELECT 'vertex' AS element, source_table, label, count(*) AS "rows" FROM @graph_vertex_rows@ GROUP BY ALL
UNION ALL SELECT 'edge', source_table, label, count(*) FROM @graph_edge_rows@ GROUP BY ALL
