-- Row counts of the ten staged tables.
SELECT 'tax_registry' AS table_name, count(*) AS "rows" FROM tax_registry
UNION ALL SELECT 'civil_registry', count(*) FROM civil_registry WHERE base = 'DETRAN'
UNION ALL SELECT 'companies', count(*) FROM companies
UNION ALL SELECT 'partners', count(*) FROM partners
UNION ALL SELECT 'employments', count(*) FROM employments
UNION ALL SELECT 'vehicles', count(*) FROM vehicles WHERE placa <> 'PLACA'
UNION ALL SELECT 'fines', count(*) FROM fines WHERE cd_org_aut <> 'CD_ORG_AUT'
UNION ALL SELECT 'case_parties', count(*) FROM case_parties p
    JOIN case_lookups r ON r.kind = 'role' AND r.code = p.pers_tppe_dk
UNION ALL SELECT 'offices', count(*) FROM case_lookups WHERE kind = 'office'
UNION ALL SELECT 'legal_cases', count(*) FROM legal_cases c
    JOIN case_lookups k ON k.kind = 'class' AND k.code = c.docu_cldc_dk
