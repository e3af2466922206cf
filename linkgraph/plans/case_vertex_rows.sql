-- Documento vertices: classified cases.
SELECT sha1(regexp_replace(concat_ws('', CAST(c.docu_dk AS VARCHAR), c.docu_nr_externo,
            CAST(c.docu_orgi_orga_dk_responsavel AS VARCHAR)), '[^\x00-\x7F]', '', 'g')) AS uuid,
       c.docu_orgi_orga_dk_responsavel AS cdorgao, k.descricao AS cldc_ds_hierarquia, c.docu_dk,
       c.docu_dt_cadastro AS dt_cadastro, c.docu_nr_externo AS nr_externo, c.docu_nr_mp AS nr_mp,
       'Documento' AS label
FROM legal_cases c JOIN case_lookups k ON k.kind = 'class' AND k.code = c.docu_cldc_dk
