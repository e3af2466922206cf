-- Persons with overlapping jobs at different companies, by direct pair comparison.
WITH j AS (
    SELECT DISTINCT cpf, cnpj, dt_inicio, dt_fim FROM employments WHERE cpf IS NOT NULL AND dt_inicio IS NOT NULL
      AND (dt_fim IS NULL OR dt_fim >= dt_inicio)
), j2 AS (SELECT *, row_number() OVER () AS rid FROM j),
pairs AS (
    SELECT a.cpf, a.cnpj AS ca, b.cnpj AS cb
    FROM j2 a JOIN j2 b ON a.cpf = b.cpf AND a.rid < b.rid AND a.cnpj IS DISTINCT FROM b.cnpj
    WHERE a.dt_inicio <= coalesce(b.dt_fim, TIMESTAMP '9999-12-31') AND b.dt_inicio <= coalesce(a.dt_fim, TIMESTAMP '9999-12-31')
)
SELECT cpf, count(*) AS pairs,
       (SELECT count(DISTINCT c) FROM (SELECT ca AS c FROM pairs p2 WHERE p2.cpf = pairs.cpf
                                       UNION ALL SELECT cb FROM pairs p3 WHERE p3.cpf = pairs.cpf)) AS companies
FROM pairs GROUP BY cpf
