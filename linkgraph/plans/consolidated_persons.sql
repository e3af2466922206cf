-- One record per person cluster; the table person_clusters (record, cluster) holds the clusters.
WITH card AS (
    SELECT DISTINCT num_rg, nome_rg, nome_mae_rg, data_nascimento_rg, dt_expedicao_rg FROM @merged_persons@ WHERE num_rg IS NOT NULL
), item AS (
    SELECT 'tax:' || num_cpf AS record, 0 AS place, num_cpf AS tax_id, NULL AS issued, NULL AS card, NULL AS party, nome, nome_mae,
           data_nascimento FROM tax_registry
    UNION ALL SELECT 'card:' || num_rg, 1, NULL, dt_expedicao_rg, num_rg, NULL, nome_rg, nome_mae_rg, data_nascimento_rg FROM card
    UNION ALL SELECT 'party:' || pess_dk, 2, NULL, NULL, NULL, pess_dk, pesf_nm_pessoa_fisica, pesf_nm_mae, pesf_dt_nasc
    FROM party_people WHERE pesf_pess_dk IS NOT NULL
)
SELECT cluster,
       coalesce(list_sort(list(DISTINCT tax_id) FILTER (tax_id IS NOT NULL)), []) AS tax_ids,
       coalesce(list_sort(list(DISTINCT card) FILTER (card IS NOT NULL)), []) AS card_numbers,
       coalesce(list_sort(list(DISTINCT party) FILTER (party IS NOT NULL)), []) AS party_keys,
       first(nome ORDER BY place, tax_id, issued DESC NULLS LAST, card, party, nome) FILTER (nome <> '') AS nome,
       first(nome_mae ORDER BY place, tax_id, issued DESC NULLS LAST, card, party, nome_mae) FILTER (nome_mae <> '') AS nome_mae,
       first(data_nascimento ORDER BY place, tax_id, issued DESC NULLS LAST, card, party, data_nascimento)
           FILTER (data_nascimento IS NOT NULL) AS data_nascimento,
       max((tax_id IS NOT NULL AND tax_id IN (SELECT cpf FROM watchlist))::INT) AS sensivel
FROM item JOIN person_clusters USING (record) GROUP BY cluster
