-- Ownership and offence edges of vehicles and fines (edge IDs are open).
WITH p AS (SELECT * FROM @merged_persons@ WHERE num_cpf IS NOT NULL),
c AS (SELECT * FROM @company_vertex_rows@),
v AS (SELECT * FROM @vehicle_vertex_rows@),
f AS (
    SELECT sha1(regexp_replace(concat_ws('', CAST(aa_inf AS VARCHAR), cd_org_aut, ds_org_aut, autoinfra, id_ntf_ar_aut_sm,
               pl_vei_inf, cd_inf, dv_cd_inf, desd_cd_inf, ds_inf_tab, tp_enq_tab, pto_inf_tab, cd_cls_agt, nu_agt_inf,
               strftime(dt_inf, '%Y-%m-%d %H:%M:%S'), hr_inf, localinfra, tve_tab_descricao_marca, descricao_especie,
               descricao_categorias, descricao_tipo, descricao_cor, strftime(dt_status_aut_sm, '%Y-%m-%d %H:%M:%S')),
               '[^\x00-\x7F]', '', 'g')) AS uuid, ident2, pl_vei_inf
    FROM fines WHERE cd_org_aut <> 'CD_ORG_AUT'
)
SELECT p.uuid AS src, f.uuid AS dst, 'AUTUADO' AS label, 'pessoa_multa' AS edge_table
FROM p JOIN f ON p.num_cpf = substring(f.ident2, 4)
UNION ALL SELECT v.uuid, f.uuid, 'AUTUADO', 'veiculo_multa' FROM v JOIN f ON v.placa = f.pl_vei_inf WHERE v.cpfcgc IS NOT NULL
UNION ALL SELECT p.uuid, v.uuid, 'PROPRIETARIO', 'pessoa_veiculo' FROM p JOIN v ON p.num_cpf = substring(v.cpfcgc, 4)
UNION ALL SELECT c.uuid, v.uuid, 'PROPRIETARIO', 'empresa_veiculo' FROM c JOIN v ON c.num_cnpj = v.cpfcgc
UNION ALL SELECT c.uuid, f.uuid, 'AUTUADO', 'empresa_multa' FROM c JOIN f ON c.num_cnpj = f.ident2
