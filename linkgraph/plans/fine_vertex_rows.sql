-- Multa vertices, header lines left out, repeats kept.
SELECT sha1(regexp_replace(concat_ws('', CAST(aa_inf AS VARCHAR), cd_org_aut, ds_org_aut, autoinfra, id_ntf_ar_aut_sm,
            pl_vei_inf, cd_inf, dv_cd_inf, desd_cd_inf, ds_inf_tab, tp_enq_tab, pto_inf_tab, cd_cls_agt, nu_agt_inf,
            strftime(dt_inf, '%Y-%m-%d %H:%M:%S'), hr_inf, localinfra, tve_tab_descricao_marca, descricao_especie,
            descricao_categorias, descricao_tipo, descricao_cor, strftime(dt_status_aut_sm, '%Y-%m-%d %H:%M:%S')),
            '[^\x00-\x7F]', '', 'g')) AS uuid,
       autoinfra, dt_inf AS datainfra, ds_inf_tab AS descinfra, ident2 AS cpfcnpj, nm_con_inf AS proprietario,
       pl_vei_inf AS placa, 'Multa' AS label
FROM fines WHERE cd_org_aut <> 'CD_ORG_AUT'
