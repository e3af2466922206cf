-- Fines and offence points per vehicle owner.
WITH v AS (SELECT cpfcgc AS owner_key, placa FROM vehicles WHERE placa <> 'PLACA' AND cpfcgc IS NOT NULL AND cpfcgc <> ''),
n AS (SELECT DISTINCT autoinfra, pl_vei_inf, coalesce(TRY_CAST(pto_inf_tab AS BIGINT), 0) AS points
      FROM fines WHERE cd_org_aut <> 'CD_ORG_AUT'),
hit AS (SELECT DISTINCT v.owner_key, n.autoinfra, n.points FROM v JOIN n ON n.pl_vei_inf = v.placa)
SELECT o.owner_key, o.vehicles, coalesce(h.fines, 0) AS fines, coalesce(h.points, 0) AS points
FROM (SELECT owner_key, count(*) AS vehicles FROM v GROUP BY 1) o
LEFT JOIN (SELECT owner_key, count(*) AS fines, sum(points) AS points FROM hit GROUP BY 1) h USING (owner_key)
