-- Orgao vertices.
SELECT sha1(regexp_replace(concat_ws('', CAST(code AS VARCHAR), descricao), '[^\x00-\x7F]', '', 'g')) AS uuid,
       code AS cd_orgao, descricao AS nm_orgao, nm_regiao, nm_comarca, nm_foro, nm_tporgao, 'Orgao' AS label
FROM case_lookups WHERE kind = 'office'
