-- Distinct notices per issuing authority and offence day.
SELECT cd_org_aut, CAST(dt_inf AS DATE) AS day, count(DISTINCT autoinfra) AS fines
FROM fines WHERE cd_org_aut <> 'CD_ORG_AUT' AND dt_inf IS NOT NULL
GROUP BY 1, 2
