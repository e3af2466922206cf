-- Case search documents: classified cases with at least one party, and their set of party descriptions.
WITH parties AS (SELECT * FROM @party_vertex_rows@),
cases AS (SELECT * FROM @case_vertex_rows@)
SELECT c.uuid, c.cdorgao, c.cldc_ds_hierarquia, c.docu_dk, c.dt_cadastro, c.nr_externo, c.nr_mp,
       list_sort(list_distinct(list_filter(list(p.tppe_descricao || ' - ' || p.cpfcnpj || ' - ' || p.pess_nm_pessoa),
            lambda x: x IS NOT NULL))) AS ds_info_personagem,
       'Documento' AS label
FROM cases c JOIN parties p ON p.pers_docu_dk = c.docu_dk
GROUP BY ALL
