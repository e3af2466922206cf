-- One row per vertex ID: smallest label, then table, and the number of copies.
SELECT id, min(label) AS label,
       min(source_table) FILTER (WHERE label = (SELECT min(label) FROM @graph_vertex_rows@ x WHERE x.id = v.id)) AS source_table,
       count(*) AS copies
FROM @graph_vertex_rows@ v WHERE id IS NOT NULL GROUP BY id
