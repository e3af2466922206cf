import os
import tempfile

from pyspark.sql import functions as F

from linkgraph.plans import incremental, jobs
from linkgraph.sources import read_table
from tests.helpers import assert_same_rows


def test_incremental_merge_equals_full_merge(spark, sf001):
    full = jobs.merge_persons(spark, sf001).toPandas()
    assert_same_rows(incremental.incremental_person_merge(spark, sf001).toPandas(), full)


def _files(root):
    return {os.path.join(folder, name) for folder, _, names in os.walk(f"{root}/persons") for name in names if name.startswith("part-")}


def test_a_small_batch_of_cards_leaves_other_files_untouched(spark, sf001):
    tax, civil = (read_table(spark, sf001, name, with_row_id=True) for name in ("tax_registry", "civil_registry"))
    watch = read_table(spark, sf001, "watchlist")
    root = tempfile.mkdtemp(prefix="persons-")
    tables = incremental.PersonTables(spark, root, parts=200)
    tables.create(tax, civil, watch)
    few = civil.where(F.col("nu_rg").isNotNull() & (F.pmod(F.xxhash64("nu_rg"), F.lit(400)) == 7))
    tables.apply(civil.join(few.select("_rid"), "_rid", "left_anti"), watch)
    before = _files(root)
    parts = tables.apply(few, watch)
    stayed = {f"part={f.split('part=')[1].split('/')[0]}" for f in before & _files(root)}
    assert 0 < len(parts) < 100 and len(stayed) >= 200 - len(parts) and not stayed & {f"part={p}" for p in parts}
    full = jobs.merge_persons(spark, sf001)
    assert_same_rows(tables.read("persons").select(*full.columns).toPandas(), full.toPandas())
    assert tables.apply(few, watch) == []


def test_upsert_is_idempotent_order_free_and_leaves_other_buckets(spark, sf001):
    rows = incremental.with_job_id(read_table(spark, sf001, "employments"))
    in_time = F.coalesce(F.col("dt_inicio") < F.lit("2010-01-01").cast("timestamp_ntz"), F.lit(False))
    early, late = rows.where(in_time), rows.where(~in_time)
    tables = [incremental.job_table(spark, tempfile.mkdtemp(prefix="upsert-"), buckets=8) for _ in range(2)]
    for table, batches in zip(tables, ((early, late), (late, early))):
        for batch in batches:
            table.upsert(batch)
    first, second = (t.read(rows.schema) for t in tables)
    assert_same_rows(first.toPandas(), second.toPandas())
    assert first.count() == first.select("uuid").distinct().count() == rows.select("uuid").distinct().count()

    before = tables[0].folders()
    assert tables[0].upsert(early) == 0 and tables[0].folders() == before
    # A made-up job that no table holds.
    new = incremental.with_job_id(rows.limit(1).withColumn("cpf", F.lit("made-up")))
    assert tables[0].upsert(new) == 1
    after = tables[0].folders()
    assert sum(after[b] != before[b] for b in before) == 1
    assert tables[0].read(rows.schema).count() == first.count() + 1


def test_upsert_moves_each_row_once(spark):
    jobs = incremental.with_job_id(spark.sql(
        "SELECT 'c' AS cnpj, CAST(id AS STRING) AS cpf, TIMESTAMP_NTZ'2001-01-01' AS dt_inicio, CAST(NULL AS TIMESTAMP_NTZ) AS dt_fim,"
        " '1' AS vinc_ativo FROM range(50)"))
    table = incremental.job_table(spark, tempfile.mkdtemp(prefix="upsert-"), buckets=4)
    table.upsert(jobs.limit(20))
    merged = table._merged(table.read(jobs.schema), jobs)
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert merged.where("_changed").count() == 30 and table.upsert(jobs) == 4 and table.read(jobs.schema).count() == 50
    assert table.upsert(jobs.limit(0)) == 0
