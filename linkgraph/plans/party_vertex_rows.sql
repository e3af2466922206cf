-- Personagem vertices: parties with a known role, with the party's name and tax ID.
SELECT sha1(regexp_replace(concat_ws('', CAST(p.pers_dk AS VARCHAR), CAST(p.pers_pess_dk AS VARCHAR),
            CAST(p.pers_tppe_dk AS VARCHAR)), '[^\x00-\x7F]', '', 'g')) AS uuid,
       p.pers_dk, p.pers_docu_dk, p.pers_dt_inicio, p.pers_dt_fim, r.descricao AS tppe_descricao,
       pp.pess_id_cadastro_receita AS cpfcnpj, pp.pess_nm_pessoa, 'Personagem' AS label
FROM case_parties p
JOIN case_lookups r ON r.kind = 'role' AND r.code = p.pers_tppe_dk
LEFT JOIN party_people pp ON pp.pess_dk = p.pers_pess_dk
