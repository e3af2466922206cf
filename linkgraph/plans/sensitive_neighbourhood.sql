-- Direct neighbourhood of watchlisted persons by neighbour label.
WITH v AS (SELECT DISTINCT id, label FROM @graph_vertex_rows@ WHERE id IS NOT NULL),
e AS (SELECT *, row_number() OVER () AS eid FROM @graph_edge_rows@),
seeds AS (SELECT DISTINCT uuid AS id FROM @merged_persons@ WHERE sensivel = 1),
touch AS (
    SELECT s.id AS seed, e.dst AS other, e.eid FROM e JOIN seeds s ON e.src = s.id
    UNION ALL SELECT s.id, e.src, e.eid FROM e JOIN seeds s ON e.dst = s.id WHERE e.src IS DISTINCT FROM e.dst
)
SELECT t.seed, v.label AS neighbour_label, count(DISTINCT t.other) AS neighbours, count(*) AS edges
FROM touch t JOIN v ON v.id = t.other GROUP BY ALL
