-- Merged persons with the civil name where the tax name is exactly empty.
SELECT uuid, num_cpf, CASE WHEN nome = '' THEN nome_rg ELSE nome END AS nome, nome_rg
FROM @merged_persons@
