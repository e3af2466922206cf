-- Flagged vertices (watchlisted persons and their direct neighbours) and edges touching flagged persons.
WITH v AS (SELECT DISTINCT id, label FROM @graph_vertex_rows@),
e AS (SELECT * FROM @graph_edge_rows@),
seeds AS (SELECT DISTINCT uuid AS id FROM @merged_persons@ WHERE sensivel = 1),
touched AS (
    SELECT id FROM seeds
    UNION SELECT e.dst FROM e JOIN seeds s ON e.src = s.id
    UNION SELECT e.src FROM e JOIN seeds s ON e.dst = s.id
),
fv AS (SELECT v.id, v.label FROM v JOIN touched t ON t.id = v.id),
fp AS (SELECT DISTINCT id FROM fv WHERE label = 'Pessoa')
SELECT 'vertex' AS kind, id AS vertex_id, CAST(NULL AS VARCHAR) AS src, CAST(NULL AS VARCHAR) AS dst, label FROM fv
UNION ALL
SELECT 'edge', NULL, e.src, e.dst, e.label FROM e
WHERE e.src IN (SELECT id FROM fp) OR e.dst IN (SELECT id FROM fp)
