"""Streaming jobs: raw tables read as file streams, results kept restartable.

Every query checkpoints to the shared folder and runs with an
``availableNow`` trigger, so it processes what has arrived and stops; running
it again resumes from the checkpoint and neither loses nor repeats rows.

Keyed results use an upsert log: each micro-batch writes its changed keys to
its own folder ``batch=<id>`` (a replayed batch overwrites the same folder),
and the table is read as the newest entry per key (merge on read).  Stateful
deduplication and aggregation stay inside Spark's state store.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkgraph.functions import content_id, drop_header_rows
from linkgraph.operators.joins import bounded_broadcast
from linkgraph.operators.resolve import latest_per_key
from linkgraph.plans.graph import person_rows
from linkgraph.plans.jobs import workspace
from linkgraph.plans.staging import CIVIL_ID_COLUMNS, lookups
from linkgraph.sources import RAW_SCHEMAS, read_stream, shared_root
from linkgraph.sources.files import path_exists

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run(writer, checkpoint: str) -> StreamingQuery:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def stream_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Where the stream ``name`` over ``source_dir`` keeps its results and checkpoint, whatever files arrive."""
    folder = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/linkgraph/streams/{folder}/{name}"


def _log_writer(folder: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")
    return write


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB so large key sets spill to disk instead of heap."""
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", "").endswith("RocksDBStateStoreProvider"):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)


def stream_dedupe_fines(spark: SparkSession, source_dir: str, files_per_batch: int = 100) -> DataFrame:
    """Fines streamed into a staged table with header lines and repeated notices dropped."""
    use_rocksdb_state(spark)
    sink = stream_path(spark, source_dir, "fines_staged")
    stream = drop_header_rows(read_stream(spark, source_dir, "fines", max_files_per_trigger=files_per_batch), "cd_org_aut", "CD_ORG_AUT")
    _run(stream.dropDuplicates(["autoinfra"]).writeStream.format("parquet").option("path", sink),
         stream_path(spark, source_dir, "fines_staged_checkpoint"))
    return spark.read.schema(RAW_SCHEMAS["fines"]).parquet(sink)


def stream_fine_counts(spark: SparkSession, source_dir: str, files_per_batch: int = 100) -> DataFrame:
    """Distinct notices per issuing authority and offence day, kept up to date from a stream."""
    use_rocksdb_state(spark)
    log = stream_path(spark, source_dir, "fine_counts_log")
    stream = drop_header_rows(read_stream(spark, source_dir, "fines", max_files_per_trigger=files_per_batch), "cd_org_aut", "CD_ORG_AUT")
    counts = (stream.where(F.col("dt_inf").isNotNull()).dropDuplicates(["autoinfra"])
              .groupBy("cd_org_aut", F.to_date("dt_inf").alias("day")).agg(F.count(F.lit(1)).alias("fines")))
    _run(counts.writeStream.outputMode("update").foreachBatch(_log_writer(log)),
         stream_path(spark, source_dir, "fine_counts_checkpoint"))
    entries = spark.read.parquet(log) if path_exists(spark, log) else None
    if entries is None:
        return spark.createDataFrame([], "cd_org_aut string, day date, fines bigint")
    return entries.groupBy("cd_org_aut", "day").agg(
        F.max_by("fines", "_batch").alias("fines")).select("cd_org_aut", "day", "fines")


def stream_point_alerts(spark: SparkSession, source_dir: str, limit: int = 20, files_per_batch: int = 100) -> DataFrame:
    """Offenders whose offence points within 365 days reach ``limit``, and the first day on which they do.

    The stream keeps points and notices per offender and day, so a late fine changes
    the day that it belongs to and every total after it.  A notice counts once.
    """
    use_rocksdb_state(spark)
    log = stream_path(spark, source_dir, "offence_points_log")
    stream = read_stream(spark, source_dir, "fines", max_files_per_trigger=files_per_batch).where(
        ~F.col("cd_org_aut").eqNullSafe("CD_ORG_AUT") & F.col("dt_inf").isNotNull() & (F.col("ident2") != ""))
    daily = stream.dropDuplicates(["autoinfra"]).groupBy("ident2", F.to_date("dt_inf").alias("day")).agg(
        F.sum(F.coalesce(F.col("pto_inf_tab").try_cast("int"), F.lit(0))).alias("points"), F.count(F.lit(1)).alias("notices"))
    _run(daily.writeStream.outputMode("update").foreachBatch(_log_writer(log)),
         stream_path(spark, source_dir, "offence_points_checkpoint"))
    if not path_exists(spark, log):
        return spark.createDataFrame([], "ident2 string, reached_on date, points bigint, notices bigint")
    days = spark.read.parquet(log).groupBy("ident2", "day").agg(
        F.max_by("points", "_batch").alias("points"), F.max_by("notices", "_batch").alias("notices"))
    year = Window.partitionBy("ident2").orderBy(F.unix_date("day")).rangeBetween(-364, 0)
    totals = days.select("ident2", F.col("day").alias("reached_on"), F.sum("points").over(year).alias("points"),
                         F.sum("notices").over(year).alias("notices"))
    first = F.min(F.struct("reached_on", "points", "notices")).alias("first")
    return totals.where(F.col("points") >= limit).groupBy("ident2").agg(first).select("ident2", "first.*")


def stream_latest_civil_cards(spark: SparkSession, source_dir: str, files_per_batch: int = 100) -> DataFrame:
    """Per card number, the latest-issued civil rows, upserted as cards stream in."""
    log = stream_path(spark, source_dir, "latest_cards_log")
    stream = read_stream(spark, source_dir, "civil_registry", max_files_per_trigger=files_per_batch).where(
        (F.col("base") == "DETRAN") & F.col("nu_rg").isNotNull())

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # Only a batch's own latest rows per key can be latest overall.
        batch.persist()  # read once, though the newest date is found first and then joined back
        latest_per_key(batch, ["nu_rg"], "dt_expedicao_carteira").withColumn("_batch", F.lit(batch_id)) \
            .write.mode("overwrite").parquet(f"{log}/batch={batch_id}")
        batch.unpersist()
    _run(stream.writeStream.foreachBatch(upsert), stream_path(spark, source_dir, "latest_cards_checkpoint"))
    if not path_exists(spark, log):
        return spark.createDataFrame([], RAW_SCHEMAS["civil_registry"])
    return latest_per_key(spark.read.parquet(log), ["nu_rg"], "dt_expedicao_carteira").select(*CIVIL_ID_COLUMNS)


def stream_party_case_edges(spark: SparkSession, source_dir: str, files_per_batch: int = 100) -> DataFrame:
    """Party-to-case edges appended as case parties stream in."""
    ws = workspace(spark, source_dir)
    sink = stream_path(spark, source_dir, "party_case_edges")
    roles = bounded_broadcast(lookups(spark, source_dir, "role").select(F.col("code").alias("_role")))
    cases = ws.table("documento").select(F.col("docu_dk").alias("_docu"), F.col("uuid").alias("dst"))
    parties = read_stream(spark, source_dir, "case_parties", max_files_per_trigger=files_per_batch)
    parties = parties.join(roles, parties["pers_tppe_dk"] == roles["_role"])
    parties = parties.withColumn("src", content_id(parties, ["pers_dk", "pers_pess_dk", "pers_tppe_dk"]))
    edges = parties.join(cases, parties["pers_docu_dk"] == cases["_docu"]).select(
        "src", "dst", F.lit("PERSONAGEM").alias("label"))
    _run(edges.writeStream.format("parquet").option("path", sink), stream_path(spark, source_dir, "party_case_checkpoint"))
    return spark.read.schema("src string, dst string, label string").parquet(sink)


def stream_watchlist_flags(spark: SparkSession, source_dir: str, files_per_batch: int = 100) -> DataFrame:
    """Merged persons' watchlist flag, raised as watchlist entries stream in."""
    ws = workspace(spark, source_dir)
    use_rocksdb_state(spark)
    log = stream_path(spark, source_dir, "watchlist_log")
    entries = read_stream(spark, source_dir, "watchlist", max_files_per_trigger=files_per_batch).where(F.col("cpf").isNotNull()).select("cpf")
    _run(entries.dropDuplicates(["cpf"]).writeStream.foreachBatch(_log_writer(log)),
         stream_path(spark, source_dir, "watchlist_checkpoint"))
    persons = person_rows(ws).select("uuid", "num_cpf")
    if not path_exists(spark, log):
        return persons.withColumn("sensivel", F.lit(0))
    listed = spark.read.parquet(log).select(F.col("cpf").alias("_listed")).distinct()
    return (persons.join(listed, persons["num_cpf"] == listed["_listed"], "left")
            .select("uuid", "num_cpf", F.when(F.col("_listed").isNotNull(), 1).otherwise(0).alias("sensivel")))
