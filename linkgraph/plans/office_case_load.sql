-- Cases and parties per responsible office and year.
SELECT o.code AS cd_orgao, o.descricao AS nm_orgao, c.docu_ano, count(*) AS cases,
       coalesce(sum((SELECT count(*) FROM case_parties p WHERE p.pers_docu_dk = c.docu_dk)), 0) AS parties
FROM legal_cases c JOIN case_lookups o ON o.kind = 'office' AND o.code = c.docu_orgi_orga_dk_responsavel
GROUP BY 1, 2, 3
