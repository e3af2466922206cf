-- One row per fine notice, header lines dropped.
SELECT DISTINCT * FROM fines WHERE cd_org_aut <> 'CD_ORG_AUT'
