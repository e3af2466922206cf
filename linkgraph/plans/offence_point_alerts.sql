-- The first day on which an offender's points of the last 365 days reach 20.
WITH notices AS (
  SELECT autoinfra, min(ident2) AS ident2, min(dt_inf)::DATE AS day, coalesce(min(try_cast(pto_inf_tab AS INT)), 0) AS points
  FROM fines WHERE cd_org_aut IS DISTINCT FROM 'CD_ORG_AUT' AND dt_inf IS NOT NULL AND ident2 <> '' GROUP BY autoinfra),
totals AS (
  SELECT a.ident2, a.day, sum(b.points) AS points, count(*) AS notices
  FROM (SELECT DISTINCT ident2, day FROM notices) a JOIN notices b
    ON a.ident2 = b.ident2 AND b.day BETWEEN a.day - 364 AND a.day
  GROUP BY a.ident2, a.day)
SELECT ident2, day AS reached_on, points::BIGINT AS points, notices FROM totals WHERE points >= 20
QUALIFY row_number() OVER (PARTITION BY ident2 ORDER BY day) = 1
