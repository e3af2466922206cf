-- Activities of persons in the years after their death.
WITH dead AS (SELECT DISTINCT num_cpf, ano_obito FROM tax_registry WHERE ano_obito IS NOT NULL),
jobs AS (SELECT DISTINCT * FROM employments),
stakes AS (SELECT DISTINCT * FROM partners),
offices AS (SELECT DISTINCT * FROM watchlist),
cards AS (SELECT DISTINCT * FROM civil_registry WHERE base = 'DETRAN' AND nu_cpf <> ''),
notices AS (SELECT DISTINCT * FROM fines),
events AS (
  SELECT cpf, 'job' AS activity, dt_inicio AS a, dt_fim AS b, dt_fim IS NULL AS is_open FROM jobs
  UNION ALL SELECT cpf_socio, 'stake', dt_inicio, dt_fim, dt_fim IS NULL FROM stakes
  UNION ALL SELECT cpf, 'office', dt_inicio_exercicio, dt_fim_exercicio, dt_fim_exercicio IS NULL FROM offices
  UNION ALL SELECT lpad(nu_cpf, 11, '0'), 'card', dt_expedicao_carteira, NULL, false FROM cards
  UNION ALL SELECT substr(ident2, 4), 'fine', dt_inf, NULL, false FROM notices WHERE ident2[1:3] = '000')
SELECT num_cpf, ano_obito, activity, count(*) AS records, bool_or(is_open) AS still_open,
       max(greatest(CASE WHEN year(a) > ano_obito THEN a END, CASE WHEN year(b) > ano_obito THEN b END)) AS last_date
FROM dead JOIN events ON cpf = num_cpf
WHERE is_open OR year(a) > ano_obito OR year(b) > ano_obito
GROUP BY num_cpf, ano_obito, activity
