-- Empresa vertices.
SELECT sha1(regexp_replace(concat_ws('', num_cnpj, CAST(ind_matriz_filial AS VARCHAR), nome), '[^\x00-\x7F]', '', 'g')) AS uuid,
       nome_fantasia, num_cnpj, num_cpf_responsavel, data_abertura_estabelecimento, ind_matriz_filial,
       nome_municipio, sigla_uf, 'Empresa' AS label
FROM companies
