-- Per company: partners, workforce, vehicles and fines.
WITH keys AS (
    SELECT cnpj, cpf_socio AS k, dt_fim FROM partners UNION ALL SELECT cnpj, cnpj_socio, dt_fim FROM partners
)
SELECT c.num_cnpj,
  (SELECT count(DISTINCT k) FROM keys WHERE keys.cnpj = c.num_cnpj AND k IS NOT NULL AND k <> '') AS partners,
  (SELECT count(DISTINCT k) FROM keys WHERE keys.cnpj = c.num_cnpj AND k IS NOT NULL AND k <> ''
      AND dt_fim IS NULL) AS open_partners,
  (SELECT count(*) FROM employments e WHERE e.cnpj = c.num_cnpj) AS jobs,
  (SELECT count(DISTINCT e.cpf) FROM employments e WHERE e.cnpj = c.num_cnpj AND e.dt_fim IS NULL) AS active_workers,
  (SELECT count(*) FROM vehicles v WHERE v.cpfcgc = c.num_cnpj) AS vehicles,
  (SELECT count(DISTINCT f.autoinfra) FROM fines f WHERE f.cd_org_aut <> 'CD_ORG_AUT' AND f.ident2 = c.num_cnpj) AS fines
FROM companies c
