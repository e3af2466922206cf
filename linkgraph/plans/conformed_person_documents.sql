-- Person documents, one per key (smallest by the listed fields, NULLs first), with typed fields.
WITH d AS (SELECT * FROM @person_search_documents@ WHERE uuid IS NOT NULL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY cpf NULLS FIRST, rg NULLS FIRST, dt_nasc NULLS FIRST,
        nome NULLS FIRST, nome_rg NULLS FIRST, nome_mae NULLS FIRST, nome_pai NULLS FIRST, sexo NULLS FIRST,
        uf NULLS FIRST, sensivel NULLS FIRST) AS r
    FROM d
)
SELECT uuid, cpf, rg, CAST(strptime(substr(dt_nasc, 1, 10), '%Y-%m-%d') AS TIMESTAMP) AS dt_nasc, nome, nome_rg,
       nome_mae, nome_pai, sexo, uf, sensivel, label
FROM ranked WHERE r = 1
