-- Every edge row (endpoints and label) with its table.
SELECT src, dst, label, CASE label WHEN 'SOCIO' THEN 'socio' ELSE 'socio_responsavel' END AS source_table
FROM @partner_edge_rows@
UNION ALL SELECT src, dst, label, edge_table FROM @vehicle_fine_edge_rows@
UNION ALL SELECT src, dst, label, edge_table FROM @case_link_edge_rows@
UNION ALL SELECT src, dst, label, 'pessoa_mae' FROM @mother_edges@
UNION ALL SELECT src, dst, label, 'pessoa_pai' FROM @father_edges@
UNION ALL SELECT src, dst, label, 'vinculo_trabalhista' FROM @employment_edge_rows@
