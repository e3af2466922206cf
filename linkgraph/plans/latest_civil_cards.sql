-- Per card number, every DETRAN row with the latest issue date.
WITH d AS (SELECT * FROM civil_registry WHERE base = 'DETRAN' AND nu_rg IS NOT NULL),
m AS (SELECT nu_rg, max(dt_expedicao_carteira) AS mx FROM d GROUP BY nu_rg)
SELECT d.* FROM d JOIN m ON d.nu_rg = m.nu_rg AND d.dt_expedicao_carteira IS NOT DISTINCT FROM m.mx
