-- Merged rows per match category.
WITH p AS (SELECT * FROM @merged_persons@),
cats AS (SELECT * FROM (VALUES ('CPF'), ('NOME NOME_MAE DT_NASCIMENTO'), ('tax_only'), ('civil_only')) t(category)),
tagged AS (
    SELECT CASE WHEN motivo_juncao IS NOT NULL THEN motivo_juncao
                WHEN num_cpf IS NOT NULL THEN 'tax_only' ELSE 'civil_only' END AS category, num_cpf, num_rg
    FROM p
)
SELECT c.category, count(t.category) AS "rows", count(DISTINCT t.num_cpf) AS tax_ids,
       count(DISTINCT t.num_rg) AS cards
FROM cats c LEFT JOIN tagged t ON t.category = c.category
GROUP BY c.category
