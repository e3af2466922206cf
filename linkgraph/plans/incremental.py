"""Incremental maintenance: keyed upserts instead of full rebuilds.

Staged rows are kept in buckets by key, and an upsert replaces only the buckets
in which a row is new or replaced.  The pointer file ``CURRENT`` names the folders
that make up the table.  An upsert writes new folders first and moves the pointer
last, so an interrupted one leaves the previous state in place.  Merged persons are
updated in place, by the partitions that a batch of cards changes.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.functions import content_id, fold_upper, keep_source_rows, pad_key
from linkgraph.operators.resolve import latest_per_key
from linkgraph.plans.persons import PERSON_COLUMNS, merge_persons
from linkgraph.sources import new_run_dir, read_table
from linkgraph.sources.files import delete_folder, path_exists, read_text, write_text
from linkgraph.sources.scratch import ScratchTables


#: Parts into which a bucket is dealt out while it is merged, and so the most files that it has.
SLICES = 8


class BucketedTable:
    """A Parquet table with one row per key, kept in buckets by a hash of the key.

    Of all rows delivered with one key the table holds the smallest by ``order``
    (NULLs last), so batches can arrive repeatedly and in any sequence.  The
    number of buckets is fixed when the table is first written; choose it so that
    a bucket is a few files.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, order: Sequence[str], buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.order = tuple(order)
        self.buckets = buckets

    def folders(self) -> dict[int, str]:
        """The folder of each bucket that has rows."""
        pointer = f"{self.root}/CURRENT"
        if not path_exists(self.spark, pointer):
            return {}
        state = json.loads(read_text(self.spark, pointer))
        self.buckets = state["buckets"]
        return {int(bucket): folder for bucket, folder in state["folders"].items()}

    def read(self, schema) -> DataFrame:
        """The table's rows; ``schema`` also serves a table that is still empty."""
        return self._read(self.folders().values(), schema)

    def _read(self, folders, schema) -> DataFrame:
        paths = [f"{self.root}/{folder}" for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _merged(self, present: DataFrame, arrived: DataFrame) -> DataFrame:
        """The smallest row of each key, its bucket, and whether it differs from the row held ``present``.

        Rows are dealt out by bucket, in slices, and stay there until they are written.
        """
        columns = arrived.columns
        ranked = [c for name in self.order for c in (F.col(name).isNull(), F.col(name))]
        rest = [c for c in columns if c not in (self.key, *self.order)]
        row = F.struct(*[c.alias(f"_{n}") for n, c in enumerate(ranked)], *rest)
        at = {name: f"_row._{2 * n + 1}" for n, name in enumerate(self.order)}
        place = [self._bucket().alias("_bucket"), F.pmod(F.xxhash64(F.lit("slice"), self.key), F.lit(SLICES)).alias("_slice")]
        both = present.withColumn("_held", F.lit(True)).unionByName(arrived.withColumn("_held", F.lit(False)))
        return (both.select("*", *place).repartition("_bucket", "_slice").groupBy("_bucket", "_slice", self.key)
                .agg(F.min(row).alias("_row"), F.min(F.when(F.col("_held"), row)).alias("_was"))
                .select(*[F.col(c) if c == self.key else F.col(at.get(c, f"_row.{c}")).alias(c) for c in columns],
                        (~F.col("_row").eqNullSafe(F.col("_was"))).alias("_changed"), "_bucket"))

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def upsert(self, batch: DataFrame) -> int:
        """Merge a batch into the table; returns how many buckets were replaced."""
        held = self.folders()
        run = uuid.uuid4().hex
        scratch = ScratchTables(self.spark, "upsert-batch")
        arrived = scratch.save(batch)
        in_batch = [r[0] for r in arrived.select(self._bucket()).distinct().collect()]
        if not in_batch:
            return 0
        present = self._read([held[b] for b in in_batch if b in held], batch.schema)
        self._merged(present, arrived).write.partitionBy("_bucket").parquet(f"{self.root}/{run}", compression="zstd")
        scratch.release(arrived)
        written = self.spark.read.parquet(f"{self.root}/{run}")
        touched = [r[0] for r in written.where("_changed").select("_bucket").distinct().collect()]
        for b in set(in_batch) - set(touched):
            delete_folder(self.spark, f"{self.root}/{run}/_bucket={b}")
        if touched:
            held |= {b: f"{run}/_bucket={b}" for b in touched}
            write_text(self.spark, f"{self.root}/CURRENT", json.dumps({"buckets": self.buckets, "folders": held}))
        return len(touched)


# ------------------------------------------------------------- staged job rows

JOB_ID_COLUMNS = ("cnpj", "cpf", "dt_inicio", "dt_fim")
JOB_ORDER = ("vinc_ativo", *JOB_ID_COLUMNS)


def job_table(spark: SparkSession, root: str, buckets: int = 64) -> BucketedTable:
    """Staged job records under ``root``, one per content ID."""
    return BucketedTable(spark, root, "uuid", JOB_ORDER, buckets)


def with_job_id(jobs: DataFrame) -> DataFrame:
    """Job records with their content ID in front."""
    return jobs.select(content_id(jobs, JOB_ID_COLUMNS).alias("uuid"), *JOB_ID_COLUMNS, "vinc_ativo")


def upsert_staged_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job records merged batch by batch into the staged table by content ID."""
    table = job_table(spark, new_run_dir(spark, "upsert-employments"))
    jobs = with_job_id(read_table(spark, source_dir, "employments"))
    early = jobs.where(F.col("dt_inicio").isNull() | (F.col("dt_inicio") < F.lit("2010-01-01").cast("timestamp_ntz")))
    for batch in (early, jobs):
        table.upsert(batch)
    return table.read(jobs.schema)


# ----------------------------------------------------------- merged persons

def _who(name: str, mother: str, born: str) -> Column:
    """A key for the attributes by which a card without a tax ID finds its owner; NULL if one is missing."""
    return F.md5(F.concat(F.col(name), F.lit("\0"), F.col(mother), F.lit("\0"), F.col(born).cast("string")))


class PersonTables:
    """The merged person table, updated in place as civil cards arrive.

    Four Parquet tables lie under ``root``, each partitioned by a hash of its key:
    ``persons``; the latest ``cards`` by number; the ``tax`` rows by tax ID; and
    ``who``, which leads from name, mother and birth date to tax IDs.  A batch reads
    and rewrites only partitions that hold something it changes.  New partitions are
    written aside first and noted in the file ``PENDING``: if a run stops while they
    are being moved in, the next one moves them again.
    """

    def __init__(self, spark: SparkSession, root: str, parts: int = 64):
        self.spark, self.root, self.parts = spark, root.rstrip("/"), parts

    def _part(self, key: Column | str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.parts)).cast("int")

    def create(self, tax: DataFrame, civil: DataFrame, watchlist: DataFrame) -> None:
        """Start from the tax registry, with no card yet; ``civil`` gives the cards' columns."""
        cards = civil.where(F.lit(False))
        who = tax.select(_who("nome", "nome_mae", "data_nascimento").alias("who"), "num_cpf").where("who IS NOT NULL")
        tables = {"tax": (tax, "num_cpf"), "who": (who, "who"), "cards": (cards, "nu_rg"),
                  "persons": (merge_persons(tax, cards, watchlist), F.coalesce("num_cpf", "num_rg"))}
        for name, (df, key) in tables.items():
            filled = df.withColumn("part", self._part(key)).unionByName(self._marks([0]), allowMissingColumns=True)
            filled.hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(f"{self.root}/{name}")

    def _marks(self, parts: list[int]) -> DataFrame:
        """A row without a value for each partition, so that none is empty."""
        return self.spark.createDataFrame([(part,) for part in parts], "part int")

    def read(self, name: str, parts: Iterable[int] | None = None) -> DataFrame:
        """A table's rows, or those of some of its partitions."""
        df = self.spark.read.parquet(f"{self.root}/{name}")
        if parts is not None:
            df = df.where(F.col("part").isin(list(parts)))
        return df.where("_rid IS NOT NULL") if "_rid" in df.columns else df

    def _parts_of(self, keys: DataFrame) -> list[int]:
        """The partitions that hold the keys in a frame's only column: a number for each partition at most."""
        return sorted(r[0] for r in keys.select(self._part(keys.columns[0])).distinct().collect())

    def _replace(self, changed: dict[str, tuple[DataFrame, list[int]]]) -> None:
        """Put new partitions in the place of old ones."""
        aside = ScratchTables(self.spark, "person-parts")
        folders = {}
        for name, (df, parts) in changed.items():
            filled = df.unionByName(self._marks(parts), allowMissingColumns=True)
            folders[name] = aside.path(aside.save(filled.hint("rebalance", "part")))
        write_text(self.spark, f"{self.root}/PENDING", json.dumps(folders))
        self._finish()

    def _finish(self) -> None:
        """Move in the partitions that ``PENDING`` names."""
        pending = f"{self.root}/PENDING"
        folders = json.loads(read_text(self.spark, pending)) if path_exists(self.spark, pending) else {}
        for name, folder in folders.items():
            (self.spark.read.parquet(folder).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("part").parquet(f"{self.root}/{name}"))
        if folders:
            write_text(self.spark, pending, "{}")

    def apply(self, batch: DataFrame, watchlist: DataFrame) -> list[int]:
        """Merge a batch of raw civil rows; returns the partitions of ``persons`` that were rewritten.

        Rows are told apart by ``_rid``, so applying a batch again rewrites nothing.
        """
        self._finish()
        scratch = ScratchTables(self.spark, "card-batch")
        fresh = scratch.save(keep_source_rows(batch, "base", "DETRAN").where(F.col("nu_rg").isNotNull()))
        numbers = fresh.select("nu_rg").distinct()
        card_parts = self._parts_of(numbers)
        held = self.read("cards", card_parts).drop("part")
        before = held.join(numbers, "nu_rg", "left_semi").select(*fresh.columns)
        after = scratch.save(latest_per_key(before.unionByName(fresh).dropDuplicates(["_rid"]), ["nu_rg"], "dt_expedicao_carteira"))
        differ = after.join(before, "_rid", "left_anti").unionByName(before.join(after, "_rid", "left_anti"))
        changed = scratch.save(differ.select("nu_rg").distinct())
        if changed.isEmpty():
            return []

        # Tax IDs that a changed card, as it was or is, can belong to.
        versions = scratch.save(before.unionByName(after).join(changed, "nu_rg", "left_semi"))
        blank = versions.where("nu_cpf = ''").select(
            fold_upper(F.col("no_cidadao")).alias("name"), fold_upper(F.col("no_maecidadao")).alias("mother"), "dt_nascimento")
        who = scratch.save(blank.select(_who("name", "mother", "dt_nascimento").alias("who")).where("who IS NOT NULL").distinct())
        owners = self.read("who", self._parts_of(who)).join(who, "who", "left_semi").select("num_cpf")
        affected = scratch.save(owners.unionByName(versions.select(pad_key(F.col("nu_cpf")).alias("num_cpf")))
                                .where("num_cpf IS NOT NULL").distinct())
        tax_parts = self._parts_of(affected)
        parts = sorted({*tax_parts, *self._parts_of(changed)})

        # Pairs with unchanged cards stay; a tax row stands alone only while it has no pair.
        new_cards = after.join(changed, "nu_rg", "left_semi")
        tax = self.read("tax", tax_parts).drop("part").join(affected, "num_cpf", "left_semi")
        redone = scratch.save(merge_persons(tax, new_cards, watchlist, materialize=scratch.save))
        old = self.read("persons", parts)
        kept = old.join(changed, old["num_rg"] == changed["nu_rg"], "left_anti")
        paired = kept.where("num_rg IS NOT NULL").select("num_cpf").where("num_cpf IS NOT NULL").distinct()
        alone = F.col("num_rg").isNull()
        merged = (kept.where(~alone).unionByName(kept.where(alone).join(affected, "num_cpf", "left_anti").select(*kept.columns))
                  .unionByName(redone.where(~alone).unionByName(redone.where(alone).join(paired, "num_cpf", "left_anti").select(*redone.columns))
                               .withColumn("part", self._part(F.coalesce("num_cpf", "num_rg")))))
        cards = held.join(numbers, "nu_rg", "left_anti").select(*fresh.columns).unionByName(after)
        self._replace({"persons": (merged, parts), "cards": (cards.withColumn("part", self._part("nu_rg")), card_parts)})
        return parts


def incremental_person_merge(spark: SparkSession, source_dir: str, cutoff: str = "2015-01-01") -> DataFrame:
    """Merged persons maintained by upserting two batches of civil cards."""
    tax = read_table(spark, source_dir, "tax_registry", with_row_id=True)
    watchlist = read_table(spark, source_dir, "watchlist")
    civil = read_table(spark, source_dir, "civil_registry", with_row_id=True)
    issued = F.col("dt_expedicao_carteira")
    early = issued.isNull() | (issued < F.lit(cutoff).cast("timestamp_ntz"))
    tables = PersonTables(spark, new_run_dir(spark, "persons"))
    tables.create(tax, civil, watchlist)
    for batch in (civil.where(early), civil.where(~early)):
        tables.apply(batch, watchlist)
    return tables.read("persons").select(*PERSON_COLUMNS)
