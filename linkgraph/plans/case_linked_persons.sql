-- Per case with parties: its party vertices and the distinct persons linked to them.
WITH pv AS (SELECT * FROM @party_vertex_rows@), cv AS (SELECT * FROM @case_vertex_rows@),
pp AS (SELECT src, dst FROM @case_link_edge_rows@ WHERE edge_table = 'pessoa_personagem')
SELECT cv.docu_dk, count(*) AS parties,
       (SELECT count(DISTINCT pp.src) FROM pp JOIN pv x ON x.uuid = pp.dst WHERE x.pers_docu_dk = cv.docu_dk) AS linked_persons
FROM cv JOIN pv ON pv.pers_docu_dk = cv.docu_dk GROUP BY cv.docu_dk
