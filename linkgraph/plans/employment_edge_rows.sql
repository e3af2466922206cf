-- Employment edges; the edge ID is the job row's content ID.
WITH p AS (SELECT * FROM @merged_persons@), c AS (SELECT * FROM @company_vertex_rows@)
SELECT sha1(regexp_replace(concat_ws('', e.cnpj, e.cpf, strftime(e.dt_inicio, '%Y-%m-%d %H:%M:%S'),
            strftime(e.dt_fim, '%Y-%m-%d %H:%M:%S')), '[^\x00-\x7F]', '', 'g')) AS id,
       p.uuid AS src, c.uuid AS dst, 'TRABALHA' AS label, e.dt_inicio, e.dt_fim, e.vinc_ativo
FROM employments e JOIN c ON c.num_cnpj = e.cnpj JOIN p ON p.num_cpf = e.cpf
