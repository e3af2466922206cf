-- Distinct active workers at 00:00 on 31 December per company and year, 1990 to 2024.
WITH y AS (SELECT range AS year, make_timestamp(range, 12, 31, 0, 0, 0) AS t FROM range(1990, 2025)),
j AS (SELECT cnpj, cpf, dt_inicio, dt_fim FROM employments WHERE cpf IS NOT NULL AND dt_inicio IS NOT NULL)
SELECT j.cnpj, CAST(y.year AS INTEGER) AS year, c.nome, count(DISTINCT j.cpf) AS workers
FROM j JOIN y ON j.dt_inicio <= y.t AND (j.dt_fim IS NULL OR j.dt_fim >= y.t)
LEFT JOIN companies c ON c.num_cnpj = j.cnpj
GROUP BY 1, 2, 3
