-- Per taxpayer: linked companies, partnerships, jobs, vehicles, fines, cases and watchlist status.
SELECT t.num_cpf,
  (SELECT count(*) FROM companies c WHERE c.num_cpf_responsavel = t.num_cpf) AS responsible,
  (SELECT count(*) FROM partners p WHERE p.cpf_socio = t.num_cpf) AS partnerships,
  (SELECT count(*) FROM employments e WHERE e.cpf = t.num_cpf) AS jobs,
  (SELECT count(*) FROM employments e WHERE e.cpf = t.num_cpf AND e.dt_fim IS NULL) AS open_jobs,
  (SELECT count(*) FROM vehicles v WHERE v.placa <> 'PLACA' AND substring(v.cpfcgc, 4) = t.num_cpf) AS vehicles,
  (SELECT count(DISTINCT f.autoinfra) FROM fines f
     WHERE f.cd_org_aut <> 'CD_ORG_AUT' AND substring(f.ident2, 4) = t.num_cpf) AS fines,
  (SELECT count(DISTINCT cp.pers_docu_dk) FROM case_parties cp JOIN party_people pp ON pp.pess_dk = cp.pers_pess_dk
     WHERE pp.pesf_cpf = t.num_cpf) AS cases,
  EXISTS (SELECT 1 FROM watchlist w WHERE w.cpf = t.num_cpf) AS watchlisted
FROM tax_registry t
