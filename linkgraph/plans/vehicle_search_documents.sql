-- Vehicle search documents.
SELECT sha1(regexp_replace(concat_ws('', placa, renavam, chassi), '[^\x00-\x7F]', '', 'g')) AS uuid,
       proprietario, placa, renavam, marca_modelo, descricao_cor AS cor, cpfcgc AS cpfcnpj, fabric AS ano_fabric,
       modelo AS ano_modelo, chassi, 'Veiculo' AS label,
       trim(marca_modelo, ' ') || ' ' || trim(descricao_cor, ' ') || ' ' || fabric || '/' || modelo || ' ' || placa AS descricao
FROM vehicles WHERE placa <> 'PLACA'
