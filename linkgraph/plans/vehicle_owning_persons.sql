-- Merged persons owning vehicles, with the number of vehicle rows under their key.
WITH owned AS (
    SELECT substring(cpfcgc, 4) AS num_cpf, count(*) AS vehicles
    FROM vehicles WHERE placa <> 'PLACA' GROUP BY 1
)
SELECT p.uuid, p.num_cpf, o.vehicles
FROM @merged_persons@ p JOIN owned o ON o.num_cpf = p.num_cpf
