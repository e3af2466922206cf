-- Pairs of person partners and the number of companies they share.
WITH s AS (
    SELECT DISTINCT cnpj, cpf_socio FROM partners WHERE cpf_socio IS NOT NULL AND cpf_socio <> '' AND cnpj IS NOT NULL
)
SELECT a.cpf_socio AS cpf_a, b.cpf_socio AS cpf_b, count(DISTINCT a.cnpj) AS shared
FROM s a JOIN s b ON a.cnpj = b.cnpj AND a.cpf_socio < b.cpf_socio
GROUP BY 1, 2
