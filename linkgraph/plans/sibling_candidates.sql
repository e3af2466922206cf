-- Pairs of children sharing a candidate mother.
WITH m AS (SELECT DISTINCT src, dst FROM @mother_edges@)
SELECT DISTINCT a.src AS child_a, b.src AS child_b, a.dst AS mother FROM m a JOIN m b ON a.dst = b.dst AND a.src < b.src
