-- Validation counts per raw table and check.
SELECT 'tax_registry' AS table_name, 'duplicate_rows' AS "check", (SELECT count(*) FROM tax_registry) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tax_registry)) AS violations
UNION ALL SELECT 'civil_registry', 'duplicate_rows', (SELECT count(*) FROM civil_registry) - (SELECT count(*) FROM (SELECT DISTINCT * FROM civil_registry))
UNION ALL SELECT 'watchlist', 'duplicate_rows', (SELECT count(*) FROM watchlist) - (SELECT count(*) FROM (SELECT DISTINCT * FROM watchlist))
UNION ALL SELECT 'companies', 'duplicate_rows', (SELECT count(*) FROM companies) - (SELECT count(*) FROM (SELECT DISTINCT * FROM companies))
UNION ALL SELECT 'partners', 'duplicate_rows', (SELECT count(*) FROM partners) - (SELECT count(*) FROM (SELECT DISTINCT * FROM partners))
UNION ALL SELECT 'employments', 'duplicate_rows', (SELECT count(*) FROM employments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM employments))
UNION ALL SELECT 'vehicles', 'duplicate_rows', (SELECT count(*) FROM vehicles) - (SELECT count(*) FROM (SELECT DISTINCT * FROM vehicles))
UNION ALL SELECT 'fines', 'duplicate_rows', (SELECT count(*) FROM fines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fines))
UNION ALL SELECT 'legal_cases', 'duplicate_rows', (SELECT count(*) FROM legal_cases) - (SELECT count(*) FROM (SELECT DISTINCT * FROM legal_cases))
UNION ALL SELECT 'case_parties', 'duplicate_rows', (SELECT count(*) FROM case_parties) - (SELECT count(*) FROM (SELECT DISTINCT * FROM case_parties))
UNION ALL SELECT 'party_people', 'duplicate_rows', (SELECT count(*) FROM party_people) - (SELECT count(*) FROM (SELECT DISTINCT * FROM party_people))
UNION ALL SELECT 'case_lookups', 'duplicate_rows', (SELECT count(*) FROM case_lookups) - (SELECT count(*) FROM (SELECT DISTINCT * FROM case_lookups))
UNION ALL SELECT 'vehicles', 'header_line', (SELECT count(*) FROM vehicles WHERE placa = 'PLACA')
UNION ALL SELECT 'fines', 'header_line', (SELECT count(*) FROM fines WHERE cd_org_aut = 'CD_ORG_AUT')
UNION ALL SELECT 'tax_registry', 'bad_tax_id', (SELECT count(*) FROM tax_registry WHERE num_cpf <> '' AND NOT regexp_full_match(num_cpf, '[0-9]{11}'))
UNION ALL SELECT 'watchlist', 'bad_tax_id', (SELECT count(*) FROM watchlist WHERE cpf <> '' AND NOT regexp_full_match(cpf, '[0-9]{11}'))
UNION ALL SELECT 'employments', 'bad_tax_id', (SELECT count(*) FROM employments WHERE cpf <> '' AND NOT regexp_full_match(cpf, '[0-9]{11}'))
UNION ALL SELECT 'partners', 'bad_tax_id', (SELECT count(*) FROM partners WHERE cpf_socio <> '' AND NOT regexp_full_match(cpf_socio, '[0-9]{11}'))
UNION ALL SELECT 'companies', 'bad_tax_id', (SELECT count(*) FROM companies WHERE num_cpf_responsavel <> '' AND NOT regexp_full_match(num_cpf_responsavel, '[0-9]{11}'))
UNION ALL SELECT 'companies', 'bad_company_id', (SELECT count(*) FROM companies WHERE num_cnpj <> '' AND NOT regexp_full_match(num_cnpj, '[0-9]{14}'))
UNION ALL SELECT 'partners', 'bad_company_id', (SELECT count(*) FROM partners
    WHERE (cnpj <> '' AND NOT regexp_full_match(cnpj, '[0-9]{14}')) OR (cnpj_socio <> '' AND NOT regexp_full_match(cnpj_socio, '[0-9]{14}')))
UNION ALL SELECT 'employments', 'bad_company_id', (SELECT count(*) FROM employments WHERE cnpj <> '' AND NOT regexp_full_match(cnpj, '[0-9]{14}'))
UNION ALL SELECT 'legal_cases', 'unknown_code', (SELECT count(*) FROM legal_cases c
    WHERE (c.docu_cldc_dk IS NOT NULL AND c.docu_cldc_dk NOT IN (SELECT code FROM case_lookups WHERE kind = 'class'))
       OR (c.docu_orgi_orga_dk_responsavel IS NOT NULL
           AND c.docu_orgi_orga_dk_responsavel NOT IN (SELECT code FROM case_lookups WHERE kind = 'office')))
UNION ALL SELECT 'case_parties', 'unknown_code', (SELECT count(*) FROM case_parties p
    WHERE NOT EXISTS (SELECT 1 FROM case_lookups r WHERE r.kind = 'role' AND r.code = p.pers_tppe_dk))
UNION ALL SELECT 'case_parties', 'dangling_case', (SELECT count(*) FROM case_parties p
    WHERE NOT EXISTS (SELECT 1 FROM legal_cases c WHERE c.docu_dk = p.pers_docu_dk))
