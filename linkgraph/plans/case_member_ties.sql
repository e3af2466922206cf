-- Taxpayers behind different parties of a case who share a company or an employer, or may be parent and child.
WITH person AS (SELECT DISTINCT uuid, num_cpf AS cpf FROM @merged_persons@ WHERE num_cpf IS NOT NULL),
party AS (SELECT uuid, pers_dk, pers_docu_dk AS docu_dk FROM @party_vertex_rows@),
member AS (
    SELECT DISTINCT v.docu_dk, c.pers_pess_dk AS pess, p.cpf
    FROM @case_link_edge_rows@ e JOIN party v ON v.uuid = e.dst JOIN case_parties c USING (pers_dk)
    JOIN person p ON p.uuid = e.src WHERE e.edge_table = 'pessoa_personagem'
), pair AS (
    SELECT DISTINCT a.docu_dk, a.cpf AS cpf_a, b.cpf AS cpf_b
    FROM member a JOIN member b ON a.docu_dk = b.docu_dk AND a.cpf < b.cpf AND a.pess <> b.pess
), link AS (
    SELECT DISTINCT 'business' AS tie, p.cpf, e.dst AS company FROM @partner_edge_rows@ e JOIN person p ON p.uuid = e.src
    UNION SELECT 'work', p.cpf, e.dst FROM @employment_edge_rows@ e JOIN person p ON p.uuid = e.src
), kin AS (
    SELECT a.cpf AS child, b.cpf AS parent
    FROM (SELECT src, dst FROM @mother_edges@ UNION SELECT src, dst FROM @father_edges@) e
    JOIN person a ON a.uuid = e.src JOIN person b ON b.uuid = e.dst
)
SELECT docu_dk, cpf_a, cpf_b, x.tie, count(*) AS companies
FROM pair JOIN link x ON x.cpf = cpf_a JOIN link y ON y.cpf = cpf_b AND y.tie = x.tie AND y.company = x.company
GROUP BY ALL
UNION ALL
SELECT docu_dk, cpf_a, cpf_b, 'family', 0 FROM pair
WHERE EXISTS (FROM kin WHERE (child, parent) = (cpf_a, cpf_b) OR (child, parent) = (cpf_b, cpf_a))
