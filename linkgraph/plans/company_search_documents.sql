-- Company search documents with the responsible person's tax-registry name.
SELECT sha1(regexp_replace(concat_ws('', c.num_cnpj, CAST(c.ind_matriz_filial AS VARCHAR), c.nome), '[^\x00-\x7F]', '', 'g')) AS uuid,
       c.nome_fantasia, c.nome AS razao_social, t.nome AS responsavel, c.num_cnpj AS cnpj,
       c.num_cpf_responsavel AS cpf_responsavel, c.nome_municipio AS municipio, c.sigla_uf AS uf, 'Empresa' AS label
FROM companies c JOIN tax_registry t ON t.num_cpf = c.num_cpf_responsavel
