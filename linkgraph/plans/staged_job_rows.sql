-- Staged job records: of all rows that share a content ID, the smallest.
SELECT uuid, cnpj, cpf, dt_inicio, dt_fim, vinc_ativo
FROM (
    SELECT sha1(regexp_replace(concat_ws('', cnpj, cpf, strftime(dt_inicio, '%Y-%m-%d %H:%M:%S'),
                strftime(dt_fim, '%Y-%m-%d %H:%M:%S')), '[^\x00-\x7F]', '', 'g')) AS uuid, *
    FROM employments
)
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY vinc_ativo NULLS LAST, cnpj NULLS LAST, cpf NULLS LAST,
                           dt_inicio NULLS LAST, dt_fim NULLS LAST) = 1
