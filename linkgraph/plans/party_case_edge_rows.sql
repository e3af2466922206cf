-- Party-to-case edges between party and case vertices.
SELECT p.uuid AS src, c.uuid AS dst, 'PERSONAGEM' AS label
FROM @party_vertex_rows@ p JOIN @case_vertex_rows@ c ON c.docu_dk = p.pers_docu_dk
