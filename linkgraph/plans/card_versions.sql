-- Versions of ID cards, each compared with all rows of the issue date before.
WITH versions AS (
  SELECT DISTINCT nu_rg AS num_rg, dt_expedicao_carteira AS valid_from,
    trim(regexp_replace(translate(upper(no_cidadao), 'ÁÀÂÃÄÅĀÉÈÊËĒÍÌÎÏĪÓÒÔÕÖŌÚÙÛÜŰŪÇÑÝ', 'AAAAAAAEEEEEIIIIIOOOOOOUUUUUUCNY'), ' +', ' ', 'g'), ' ') AS nome_rg,
    trim(regexp_replace(translate(upper(no_paicidadao), 'ÁÀÂÃÄÅĀÉÈÊËĒÍÌÎÏĪÓÒÔÕÖŌÚÙÛÜŰŪÇÑÝ', 'AAAAAAAEEEEEIIIIIOOOOOOUUUUUUCNY'), ' +', ' ', 'g'), ' ') AS nome_pai,
    trim(regexp_replace(translate(upper(no_maecidadao), 'ÁÀÂÃÄÅĀÉÈÊËĒÍÌÎÏĪÓÒÔÕÖŌÚÙÛÜŰŪÇÑÝ', 'AAAAAAAEEEEEIIIIIOOOOOOUUUUUUCNY'), ' +', ' ', 'g'), ' ') AS nome_mae_rg,
    trim(regexp_replace(translate(upper(endereco), 'ÁÀÂÃÄÅĀÉÈÊËĒÍÌÎÏĪÓÒÔÕÖŌÚÙÛÜŰŪÇÑÝ', 'AAAAAAAEEEEEIIIIIOOOOOOUUUUUUCNY'), ' +', ' ', 'g'), ' ') AS endereco_rg,
    trim(regexp_replace(translate(upper(municipio), 'ÁÀÂÃÄÅĀÉÈÊËĒÍÌÎÏĪÓÒÔÕÖŌÚÙÛÜŰŪÇÑÝ', 'AAAAAAAEEEEEIIIIIOOOOOOUUUUUUCNY'), ' +', ' ', 'g'), ' ') AS nome_municipio_rg
  FROM civil_registry WHERE base = 'DETRAN' AND nu_rg IS NOT NULL),
placed AS (
  SELECT v.*, (SELECT min(n.valid_from) FROM versions n WHERE n.num_rg = v.num_rg AND n.valid_from > v.valid_from) AS valid_to,
    (SELECT max(n.valid_from) FROM versions n WHERE n.num_rg = v.num_rg AND n.valid_from < v.valid_from) AS before
  FROM versions v)
SELECT num_rg, valid_from, valid_to, nome_rg, nome_pai, nome_mae_rg, endereco_rg, nome_municipio_rg,
  CASE WHEN before IS NULL THEN []::VARCHAR[] ELSE list_filter([
    CASE WHEN NOT EXISTS (SELECT 1 FROM versions p WHERE p.num_rg = v.num_rg AND p.valid_from = v.before AND p.nome_rg IS NOT DISTINCT FROM v.nome_rg) THEN 'nome_rg' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM versions p WHERE p.num_rg = v.num_rg AND p.valid_from = v.before AND p.nome_pai IS NOT DISTINCT FROM v.nome_pai) THEN 'nome_pai' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM versions p WHERE p.num_rg = v.num_rg AND p.valid_from = v.before AND p.nome_mae_rg IS NOT DISTINCT FROM v.nome_mae_rg) THEN 'nome_mae_rg' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM versions p WHERE p.num_rg = v.num_rg AND p.valid_from = v.before AND p.endereco_rg IS NOT DISTINCT FROM v.endereco_rg) THEN 'endereco_rg' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM versions p WHERE p.num_rg = v.num_rg AND p.valid_from = v.before AND p.nome_municipio_rg IS NOT DISTINCT FROM v.nome_municipio_rg) THEN 'nome_municipio_rg' END], lambda x: x IS NOT NULL) END AS changed
FROM placed v
