-- IDs of flagged persons, companies, vehicles and vessels.
SELECT DISTINCT label, vertex_id AS id FROM @flag_spread@
WHERE kind = 'vertex' AND label IN ('Pessoa', 'Empresa', 'Veiculo', 'Embarcacao')
