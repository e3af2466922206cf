-- Two chained candidate-parent hops.
WITH k AS (SELECT src, dst, parentesco FROM @mother_edges@ UNION SELECT src, dst, parentesco FROM @father_edges@)
SELECT DISTINCT a.src AS child, a.dst AS parent, b.dst AS grandparent, a.parentesco || '-' || b.parentesco AS path
FROM k a JOIN k b ON b.src = a.dst
