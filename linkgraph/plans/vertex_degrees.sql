-- In- and out-degree of every vertex ID.
WITH v AS (SELECT DISTINCT id FROM @graph_vertex_rows@ WHERE id IS NOT NULL),
e AS (SELECT * FROM @graph_edge_rows@)
SELECT v.id, (SELECT count(*) FROM e WHERE e.src = v.id) AS out_degree,
       (SELECT count(*) FROM e WHERE e.dst = v.id) AS in_degree
FROM v
