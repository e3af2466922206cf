-- Distinct (merged person, natural party person) pairs meeting any of the eight identity rules.
WITH p AS (SELECT * FROM @merged_persons@),
q AS (SELECT * FROM party_people WHERE pesf_pess_dk IS NOT NULL)
SELECT DISTINCT uuid, pesf_pess_dk FROM (
    SELECT p.uuid, q.pesf_pess_dk FROM p JOIN q ON p.num_cpf = q.pesf_cpf
    UNION ALL SELECT p.uuid, q.pesf_pess_dk FROM p JOIN q ON p.num_rg = q.pesf_nr_rg
    UNION ALL SELECT p.uuid, q.pesf_pess_dk FROM p JOIN q ON p.nome = q.pesf_nm_pessoa_fisica AND p.nome_mae = q.pesf_nm_mae
    UNION ALL SELECT p.uuid, q.pesf_pess_dk FROM p JOIN q ON p.nome = q.pesf_nm_pessoa_fisica AND p.nome_mae_rg = q.pesf_nm_mae
    UNION ALL SELECT p.uuid, q.pesf_pess_dk FROM p JOIN q ON p.nome = q.pesf_nm_pessoa_fisica AND p.data_nascimento = q.pesf_dt_nasc
    UNION ALL SELECT p.uuid, q.pesf_pess_dk FROM p JOIN q ON p.nome_rg = q.pesf_nm_pessoa_fisica AND p.nome_mae = q.pesf_nm_mae
    UNION ALL SELECT p.uuid, q.pesf_pess_dk FROM p JOIN q
        ON lower(p.nome_rg) = lower(q.pesf_nm_pessoa_fisica) AND lower(p.nome_mae_rg) = lower(q.pesf_nm_mae)
    UNION ALL SELECT p.uuid, q.pesf_pess_dk FROM p JOIN q ON p.nome_rg = q.pesf_nm_pessoa_fisica AND p.data_nascimento = q.pesf_dt_nasc
)
