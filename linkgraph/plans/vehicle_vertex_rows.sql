-- Veiculo vertices, header lines left out.
SELECT sha1(regexp_replace(concat_ws('', placa, renavam, chassi), '[^\x00-\x7F]', '', 'g')) AS uuid,
       fabric, modelo, chassi, descricao_cor, cpfcgc, marca_modelo, placa, renavam, proprietario, 'Veiculo' AS label
FROM vehicles WHERE placa <> 'PLACA'
