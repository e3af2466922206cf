-- Tax IDs on two or more merged rows.
SELECT num_cpf, count(*) AS "rows", count(DISTINCT num_rg) AS cards,
       list_sort(list_distinct(list(motivo_juncao) FILTER (WHERE motivo_juncao IS NOT NULL))) AS reasons
FROM @merged_persons@
WHERE num_cpf IS NOT NULL
GROUP BY num_cpf HAVING count(*) >= 2
