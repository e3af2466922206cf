-- Every vertex row with its table.
SELECT uuid AS id, label, 'pessoa_fisica' AS source_table FROM @person_vertex_rows@
UNION ALL SELECT uuid, label, 'empresa' FROM @company_vertex_rows@
UNION ALL SELECT uuid, label, 'veiculo' FROM @vehicle_vertex_rows@
UNION ALL SELECT uuid, label, 'multa' FROM @fine_vertex_rows@
UNION ALL SELECT uuid, label, 'documento' FROM @case_vertex_rows@
UNION ALL SELECT uuid, label, 'orgao' FROM @office_vertex_rows@
UNION ALL SELECT uuid, label, 'personagem' FROM @party_vertex_rows@
