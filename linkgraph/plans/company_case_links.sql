-- Cases that concern a company, by comparing it with every tax ID that names a party.
WITH ids AS (
  SELECT pess_dk, regexp_replace(pess_id_cadastro_receita, '[^0-9]', '', 'g') AS tax_id FROM party_people
  UNION SELECT pess_dk, regexp_replace(pesf_cpf, '[^0-9]', '', 'g') FROM party_people),
named AS (SELECT pers_docu_dk AS docu_dk, pess_dk, tax_id FROM case_parties JOIN ids ON pers_pess_dk = pess_dk WHERE tax_id <> ''),
ties AS (
  SELECT num_cnpj, 'party' AS involvement, num_cnpj AS tax_id FROM companies
  UNION SELECT a.num_cnpj, 'branch', b.num_cnpj FROM companies a JOIN companies b
        ON a.num_cnpj[1:8] = b.num_cnpj[1:8] AND a.num_cnpj <> b.num_cnpj
  UNION SELECT num_cnpj, 'owner', unnest([cpf_socio, cnpj_socio]) FROM companies JOIN partners ON cnpj = num_cnpj
  UNION SELECT num_cnpj, 'responsible', num_cpf_responsavel FROM companies)
SELECT num_cnpj, docu_dk, involvement, count(DISTINCT pess_dk) AS parties
FROM ties JOIN named USING (tax_id) GROUP BY ALL
