-- Merged persons: tax registry rows paired with the latest DETRAN ID cards.
WITH detran AS (
    SELECT * FROM civil_registry WHERE base = 'DETRAN' AND nu_rg IS NOT NULL
), latest AS (
    SELECT nu_rg, max(dt_expedicao_carteira) AS mx FROM detran GROUP BY nu_rg
), cards AS (
    SELECT d.nu_rg AS num_rg,
           lpad(d.nu_cpf, 11, '0') AS nu_cpf_rg,
           translate(upper(d.no_cidadao), 'ÁÀÂÃÄÅĀÉÈÊËĒÍÌÎÏĪÓÒÔÕÖŌÚÙÛÜŰŪÇÑÝ', 'AAAAAAAEEEEEIIIIIOOOOOOUUUUUUCNY') AS nome_rg,
           translate(upper(d.no_paicidadao), 'ÁÀÂÃÄÅĀÉÈÊËĒÍÌÎÏĪÓÒÔÕÖŌÚÙÛÜŰŪÇÑÝ', 'AAAAAAAEEEEEIIIIIOOOOOOUUUUUUCNY') AS nome_pai,
           translate(upper(d.no_maecidadao), 'ÁÀÂÃÄÅĀÉÈÊËĒÍÌÎÏĪÓÒÔÕÖŌÚÙÛÜŰŪÇÑÝ', 'AAAAAAAEEEEEIIIIIOOOOOOUUUUUUCNY') AS nome_mae_rg,
           d.dt_expedicao_carteira AS dt_expedicao_rg,
           d.dt_nascimento AS data_nascimento_rg,
           translate(upper(d.naturalidade), 'ÁÀÂÃÄÅĀÉÈÊËĒÍÌÎÏĪÓÒÔÕÖŌÚÙÛÜŰŪÇÑÝ', 'AAAAAAAEEEEEIIIIIOOOOOOUUUUUUCNY') AS naturalidade_rg,
           translate(upper(d.documento_origem), 'ÁÀÂÃÄÅĀÉÈÊËĒÍÌÎÏĪÓÒÔÕÖŌÚÙÛÜŰŪÇÑÝ', 'AAAAAAAEEEEEIIIIIOOOOOOUUUUUUCNY') AS documento_origem_rg,
           translate(upper(d.endereco), 'ÁÀÂÃÄÅĀÉÈÊËĒÍÌÎÏĪÓÒÔÕÖŌÚÙÛÜŰŪÇÑÝ', 'AAAAAAAEEEEEIIIIIOOOOOOUUUUUUCNY') AS endereco_rg,
           translate(upper(d.bairro), 'ÁÀÂÃÄÅĀÉÈÊËĒÍÌÎÏĪÓÒÔÕÖŌÚÙÛÜŰŪÇÑÝ', 'AAAAAAAEEEEEIIIIIOOOOOOUUUUUUCNY') AS nome_bairro_rg,
           translate(upper(d.municipio), 'ÁÀÂÃÄÅĀÉÈÊËĒÍÌÎÏĪÓÒÔÕÖŌÚÙÛÜŰŪÇÑÝ', 'AAAAAAAEEEEEIIIIIOOOOOOUUUUUUCNY') AS nome_municipio_rg,
           translate(upper(d.uf), 'ÁÀÂÃÄÅĀÉÈÊËĒÍÌÎÏĪÓÒÔÕÖŌÚÙÛÜŰŪÇÑÝ', 'AAAAAAAEEEEEIIIIIOOOOOOUUUUUUCNY') AS sigla_uf_rg,
           d.cep AS num_cep_rg,
           d.nu_cpf AS raw_cpf
    FROM detran d JOIN latest l
      ON d.nu_rg = l.nu_rg AND d.dt_expedicao_carteira IS NOT DISTINCT FROM l.mx
), pairs AS (
    SELECT t.*, c.* EXCLUDE (raw_cpf), 'CPF' AS motivo_juncao
    FROM tax_registry t JOIN cards c ON t.num_cpf = c.nu_cpf_rg
    UNION ALL
    SELECT t.*, c.* EXCLUDE (raw_cpf), 'NOME NOME_MAE DT_NASCIMENTO' AS motivo_juncao
    FROM tax_registry t JOIN cards c
      ON t.nome = c.nome_rg AND t.nome_mae = c.nome_mae_rg AND t.data_nascimento = c.data_nascimento_rg
    WHERE c.raw_cpf = ''
), merged AS (
    SELECT * FROM pairs
    UNION ALL BY NAME
    SELECT t.*, NULL AS motivo_juncao FROM tax_registry t
    WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.num_cpf = t.num_cpf)
    UNION ALL BY NAME
    SELECT c.* EXCLUDE (raw_cpf), NULL AS motivo_juncao FROM cards c
    WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.num_rg = c.num_rg)
)
SELECT num_cpf, nome, nome_mae, data_nascimento, ind_sexo, num_titulo_eleitor, tipo_logradouro,
       descr_logradouro, num_logradouro, descr_complemento_logradouro, nome_bairro, num_cep,
       nome_municipio, sigla_uf, num_ddd, num_telefone, num_fax, se_estrangeiro,
       nome_pais_nacionalidade, cod_situacao_cadastral, descr_situacao_cadastral,
       data_situacao_cadastral, data_inscricao, ano_obito, ano_ultima_entrega_declaracao,
       num_rg, nu_cpf_rg, nome_rg, nome_pai, nome_mae_rg, dt_expedicao_rg, data_nascimento_rg,
       naturalidade_rg, documento_origem_rg, endereco_rg, nome_bairro_rg, nome_municipio_rg,
       sigla_uf_rg, num_cep_rg, motivo_juncao,
       sha1(regexp_replace(concat_ws('', num_rg, nu_cpf_rg, nome_rg, nome_pai, nome_mae_rg,
            naturalidade_rg, documento_origem_rg, endereco_rg, nome_bairro_rg, nome_municipio_rg,
            sigla_uf_rg, num_cep_rg, num_cpf, nome, strftime(data_nascimento, '%Y-%m-%d %H:%M:%S'),
            ind_sexo, nome_mae), '[^\x00-\x7F]', '', 'g')) AS uuid,
       CASE WHEN EXISTS (SELECT 1 FROM watchlist w WHERE w.cpf = m.num_cpf) THEN 1 ELSE 0 END AS sensivel
FROM merged m
