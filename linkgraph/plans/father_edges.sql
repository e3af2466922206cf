-- Candidate-father pairs by direct band self-join (without the edge ID).
WITH p AS (SELECT * FROM @merged_persons@),
pairs AS (
    SELECT c.uuid AS src, m.uuid AS dst
    FROM p c JOIN p m ON m.nome = c.nome_pai
    WHERE c.data_nascimento > TIMESTAMP '1800-01-01' AND c.data_nascimento < TIMESTAMP '2019-01-01'
      AND c.nome_pai <> '' AND m.ind_sexo = 'M' AND m.nome <> ''
      AND m.data_nascimento > TIMESTAMP '1800-01-01' AND m.data_nascimento < TIMESTAMP '2019-01-01'
      AND c.data_nascimento BETWEEN m.data_nascimento + INTERVAL 13 YEAR AND m.data_nascimento + INTERVAL 50 YEAR
), capped AS (
    SELECT * FROM pairs WHERE src IN (SELECT src FROM pairs GROUP BY src HAVING count(*) <= 5)
)
SELECT src, dst, 'FILHO' AS label, 'PAI' AS parentesco FROM capped
