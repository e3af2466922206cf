"""Streams over tables split into several files (later files holding late rows), restarted midway."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from linkgraph.plans import jobs
from linkgraph.streaming import jobs as streaming
from tests.helpers import assert_same_rows, duck


@pytest.fixture(scope="module")
def split_source(spark, sf001):
    """A copy of the sample tables where fines, civil cards, parties and watchlist arrive as 4 files each."""
    root = tempfile.mkdtemp(prefix="stream-src-")
    for name in os.listdir(sf001):
        table = name[:-len(".parquet")]
        if table in ("fines", "civil_registry", "case_parties", "watchlist"):
            df = spark.read.parquet(os.path.join(sf001, name))
            # Four files in arrival order; the last one also repeats rows of the first.
            parts = df.withColumn("_p", F.pmod(F.xxhash64(*df.columns), F.lit(4)))
            for i in range(4):
                part = parts.where(F.col("_p") == i).drop("_p")
                if i == 3:
                    part = part.unionByName(parts.where(F.col("_p") == 0).drop("_p").limit(20))
                part.coalesce(1).write.parquet(os.path.join(root, name, f"batch{i}"))
                inner = os.path.join(root, name, f"batch{i}")
                for f in os.listdir(inner):
                    if f.endswith(".parquet"):
                        shutil.move(os.path.join(inner, f), os.path.join(root, name, f"part-{i}.parquet"))
        else:
            shutil.copy(os.path.join(sf001, name), os.path.join(root, name))
    return root


def _flat_copy(spark, split_source, table):
    return spark.read.parquet(os.path.join(split_source, f"{table}.parquet"))


def test_stream_results_equal_batch_and_survive_restart(spark, split_source):
    for run in range(2):
        counts = streaming.stream_fine_counts(spark, split_source).toPandas()
        dedup = streaming.stream_dedupe_fines(spark, split_source)
        latest = streaming.stream_latest_civil_cards(spark, split_source).toPandas()
        edges = streaming.stream_party_case_edges(spark, split_source).toPandas()
        flags = streaming.stream_watchlist_flags(spark, split_source).toPandas()

        fines = _flat_copy(spark, split_source, "fines")
        exp_counts = (fines.where((F.col("cd_org_aut") != "CD_ORG_AUT") & F.col("dt_inf").isNotNull())
                      .groupBy("cd_org_aut", F.to_date("dt_inf").alias("day"))
                      .agg(F.countDistinct("autoinfra").alias("fines")).toPandas())
        assert_same_rows(counts, exp_counts)
        assert dedup.count() == dedup.select("autoinfra").distinct().count() == \
            fines.where(F.col("cd_org_aut") != "CD_ORG_AUT").select("autoinfra").distinct().count()
        batch_edges = jobs.case_link_edges(spark, split_source).where(
            F.col("edge_table") == "personagem_documento").select("src", "dst", "label").toPandas()
        assert_same_rows(edges, batch_edges)
        persons = jobs.merge_persons(spark, split_source).select("uuid", "num_cpf", "sensivel").toPandas()
        assert_same_rows(flags, persons)
        civil = _flat_copy(spark, split_source, "civil_registry").where(
            (F.col("base") == "DETRAN") & F.col("nu_rg").isNotNull())
        mx = civil.groupBy("nu_rg").agg(F.max("dt_expedicao_carteira").alias("m"))
        exp_latest = civil.join(mx, (civil.nu_rg == mx.nu_rg) & civil.dt_expedicao_carteira.eqNullSafe(mx.m)).select(
            civil["*"]).toPandas()
        assert_same_rows(latest, exp_latest)


def test_only_new_files_are_read_after_a_restart(spark, split_source, monkeypatch):
    read = {}
    run = streaming._run

    def counted(writer, checkpoint):
        query = run(writer, checkpoint)
        read[name] = sum(p["numInputRows"] for p in query.recentProgress)
        return query

    monkeypatch.setattr(streaming, "_run", counted)
    tables = {"stream_fine_counts": "fines", "stream_dedupe_fines": "fines", "stream_latest_civil_cards": "civil_registry",
              "stream_party_case_edges": "case_parties", "stream_watchlist_flags": "watchlist"}
    for name in tables:
        getattr(streaming, name)(spark, split_source)
    for table in set(tables.values()):
        folder = os.path.join(split_source, f"{table}.parquet")
        shutil.copyfile(os.path.join(folder, "part-1.parquet"), os.path.join(folder, "part-9.parquet"))
    for name, table in tables.items():
        getattr(streaming, name)(spark, split_source)
        added = spark.read.parquet(os.path.join(split_source, f"{table}.parquet", "part-9.parquet")).count()
        assert 0 < read[name] == added, name
