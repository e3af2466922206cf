-- Pessoa vertices: one per merged person row.
SELECT uuid, num_cpf, data_nascimento, nome, nome_mae, ind_sexo, sigla_uf, num_rg, nome_rg, nome_pai,
       sensivel, 'Pessoa' AS label
FROM @merged_persons@
