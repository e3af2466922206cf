-- Person search documents.
SELECT uuid, num_cpf AS cpf, num_rg AS rg, strftime(data_nascimento, '%Y-%m-%d') || 'T00:00:00Z' AS dt_nasc,
       nome, nome_rg, nome_mae, nome_pai,
       CASE ind_sexo WHEN 'M' THEN 'Masculino' WHEN 'F' THEN 'Feminino' ELSE 'Indisponivel' END AS sexo,
       sigla_uf AS uf, EXISTS (SELECT 1 FROM watchlist w WHERE w.cpf = p.num_cpf) AS sensivel, 'Pessoa' AS label
FROM @merged_persons@ p
