-- Companies in which watchlisted persons had a stake or a job during a term in office.
WITH interests AS (
    SELECT cpf_socio AS cpf, cnpj, 'partner' AS tie, dt_inicio AS a, coalesce(dt_fim, 'infinity') AS b FROM partners
    UNION ALL
    SELECT cpf, cnpj, 'job', dt_inicio, coalesce(dt_fim, 'infinity') FROM employments
),
shared AS (
    SELECT i.cpf, i.cnpj, i.tie, greatest(i.a, w.dt_inicio_exercicio) AS s,
           least(i.b, coalesce(w.dt_fim_exercicio, 'infinity')) AS e
    FROM interests i JOIN watchlist w ON w.cpf = i.cpf
    WHERE i.cnpj IS NOT NULL AND i.a IS NOT NULL AND w.dt_inicio_exercicio IS NOT NULL
      AND i.a <= i.b AND w.dt_inicio_exercicio <= coalesce(w.dt_fim_exercicio, 'infinity')
)
SELECT cpf, cnpj, tie, min(s) AS shared_from, nullif(max(e), 'infinity') AS shared_to
FROM shared WHERE s <= e GROUP BY cpf, cnpj, tie
