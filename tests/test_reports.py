"""Yearly headcounts: each worker counts once a year, however long or often employed."""

import tempfile

from linkgraph.plans.report_jobs import employer_headcount


def test_headcount_moves_jobs_not_their_years(spark):
    root = tempfile.mkdtemp(prefix="headcount-")
    jobs = [("c", "a", "1985-01-01", None), ("c", "a", "2000-05-01", "2001-12-31"), ("c", "b", "2021-12-31", "2023-12-30"),
            ("c", None, "2000-01-01", None), ("d", "a", "2003-01-01", "2003-06-01")]
    (spark.createDataFrame(jobs, "cnpj string, cpf string, a string, b string")
     .selectExpr("cnpj", "cpf", "CAST(a AS TIMESTAMP_NTZ) AS dt_inicio", "CAST(b AS TIMESTAMP_NTZ) AS dt_fim", "'1' AS vinc_ativo")
     .write.parquet(f"{root}/employments.parquet"))
    (spark.createDataFrame([("c", "C")], "num_cnpj string, nome string").write.parquet(f"{root}/companies.parquet"))
    counts = employer_headcount(spark, root)
    assert {(r.cnpj, r.year, r.nome, r.workers) for r in counts.collect()} == {
        ("c", y, "C", 2 if y in (2021, 2022) else 1) for y in range(1990, 2025)}
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Aggregate [cnpj#", plan.index("Generate"))  # a plan lists its last step first
