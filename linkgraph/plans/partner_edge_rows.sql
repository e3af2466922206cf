-- Responsible-person and partnership edges (endpoints and properties; edge IDs are open).
WITH p AS (SELECT * FROM @merged_persons@), c AS (SELECT * FROM @company_vertex_rows@)
SELECT p.uuid AS src, c.uuid AS dst, 'SOCIO_RESPONSAVEL' AS label,
       CAST(NULL AS TIMESTAMP) AS dt_inicio, CAST(NULL AS TIMESTAMP) AS dt_fim, CAST(NULL AS VARCHAR) AS tipo_socio
FROM p JOIN c ON p.num_cpf = c.num_cpf_responsavel
UNION ALL
SELECT p.uuid, c.uuid, 'SOCIO', s.dt_inicio, s.dt_fim, s.tipo_socio
FROM partners s JOIN p ON p.num_cpf = s.cpf_socio JOIN c ON c.num_cnpj = s.cnpj
UNION ALL
SELECT o.uuid, c.uuid, 'SOCIO', s.dt_inicio, s.dt_fim, s.tipo_socio
FROM partners s JOIN c o ON o.num_cnpj = s.cnpj_socio JOIN c ON c.num_cnpj = s.cnpj
