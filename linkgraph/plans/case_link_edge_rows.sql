-- Person-party, party-case, case-office and office-root edges (edge IDs are open).
WITH links AS (SELECT * FROM @case_person_links@),
parties AS (
    SELECT sha1(regexp_replace(concat_ws('', CAST(p.pers_dk AS VARCHAR), CAST(p.pers_pess_dk AS VARCHAR),
               CAST(p.pers_tppe_dk AS VARCHAR)), '[^\x00-\x7F]', '', 'g')) AS uuid, p.pers_pess_dk, p.pers_docu_dk
    FROM case_parties p JOIN case_lookups r ON r.kind = 'role' AND r.code = p.pers_tppe_dk
),
cases AS (
    SELECT sha1(regexp_replace(concat_ws('', CAST(c.docu_dk AS VARCHAR), c.docu_nr_externo,
               CAST(c.docu_orgi_orga_dk_responsavel AS VARCHAR)), '[^\x00-\x7F]', '', 'g')) AS uuid,
           c.docu_dk, c.docu_orgi_orga_dk_responsavel
    FROM legal_cases c JOIN case_lookups k ON k.kind = 'class' AND k.code = c.docu_cldc_dk
),
offices AS (SELECT * FROM @office_vertex_rows@),
companies AS (SELECT * FROM @company_vertex_rows@)
SELECT l.uuid AS src, pa.uuid AS dst, 'PERSONAGEM' AS label, 'pessoa_personagem' AS edge_table
FROM links l JOIN parties pa ON pa.pers_pess_dk = l.pesf_pess_dk
UNION ALL SELECT pa.uuid, c.uuid, 'PERSONAGEM', 'personagem_documento' FROM parties pa JOIN cases c ON c.docu_dk = pa.pers_docu_dk
UNION ALL SELECT c.uuid, o.uuid, 'ORGAO_RESPONSAVEL', 'documento_orgao' FROM cases c JOIN offices o ON o.cd_orgao = c.docu_orgi_orga_dk_responsavel
UNION ALL SELECT o.uuid, r.uuid, 'PARTE_DE', 'orgao_raiz' FROM offices o JOIN companies r ON r.num_cnpj = '00000020000163'
