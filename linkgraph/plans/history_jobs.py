"""Jobs about time: activity after death, versions of ID cards, and person IDs that last from load to load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.functions import fold_upper, keep_source_rows, pad_key
from linkgraph.plans.graph_jobs import person_entity_clusters
from linkgraph.sources import read_table
from linkgraph.sources.scratch import ScratchTables


def activity_after_death(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons recorded as dead with jobs, stakes, offices, ID cards or fines in later years.

    One row per person and kind of activity.  Jobs, stakes and offices also count
    while they have no end date; ``still_open`` says that one has none.  Repeated
    source rows count once, and nothing in the year of death counts.
    """
    dead = read_table(spark, source_dir, "tax_registry").where("ano_obito IS NOT NULL").select("num_cpf", "ano_obito").distinct()
    cards = keep_source_rows(read_table(spark, source_dir, "civil_registry"), "base", "DETRAN").where("nu_cpf <> ''")
    fines = read_table(spark, source_dir, "fines").where("ident2 LIKE '000%'")
    none = F.lit(None).cast("timestamp_ntz")
    activities = [
        ("job", read_table(spark, source_dir, "employments"), F.col("cpf"), F.col("dt_inicio"), F.col("dt_fim"), True),
        ("stake", read_table(spark, source_dir, "partners"), F.col("cpf_socio"), F.col("dt_inicio"), F.col("dt_fim"), True),
        ("office", read_table(spark, source_dir, "watchlist"), F.col("cpf"), F.col("dt_inicio_exercicio"), F.col("dt_fim_exercicio"), True),
        ("card", cards, pad_key(F.col("nu_cpf")), F.col("dt_expedicao_carteira"), none, False),
        ("fine", fines, F.expr("substring(ident2, 4)"), F.col("dt_inf"), none, False),
    ]

    def late(date: str) -> Column:
        return F.when(F.year(date) > F.col("ano_obito"), F.col(date))

    found = []
    for name, rows, person, start, end, lasting in activities:
        is_open = end.isNull() if lasting else F.lit(False)
        # Only rows of the dead are compared as whole rows, so repeats are removed after the join.
        own = (rows.withColumns({"_start": start, "_end": end, "_open": is_open, "_cpf": person})
               .join(dead, F.col("_cpf") == dead["num_cpf"])
               .withColumn("_last", F.greatest(late("_start"), late("_end"))).where("_open OR _last IS NOT NULL").distinct())
        found.append(own.groupBy("num_cpf", "ano_obito").agg(
            F.count(F.lit(1)).alias("records"), F.max("_open").alias("still_open"), F.max("_last").alias("last_date"))
            .select("num_cpf", "ano_obito", F.lit(name).alias("activity"), "records", "still_open", "last_date"))
    return reduce(DataFrame.unionByName, found)


#: Text of a card whose changes are reported, by its name in the result.
CARD_TEXT = {"nome_rg": "no_cidadao", "nome_pai": "no_paicidadao", "nome_mae_rg": "no_maecidadao",
             "endereco_rg": "endereco", "nome_municipio_rg": "municipio"}


def civil_card_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each ID card, the period in which it was the latest, and which text changed.

    A text counts as changed if no row of the card number's issue date before has
    it.  Case, accents and extra spaces make no difference.  Undated rows have no
    period and no changes.
    """
    scratch = ScratchTables(spark, "card-history")
    cards = keep_source_rows(read_table(spark, source_dir, "civil_registry"), "base", "DETRAN").where("nu_rg IS NOT NULL")
    text = [F.trim(F.regexp_replace(fold_upper(F.col(raw)), " +", " ")).alias(name) for name, raw in CARD_TEXT.items()]
    versions = scratch.save(cards.select(
        F.col("nu_rg").alias("num_rg"), F.col("dt_expedicao_carteira").alias("valid_from"), *text).distinct())
    # One row per issue date, so a card number with very many rows is as small as its calendar.
    dates = versions.where("valid_from IS NOT NULL").select("num_rg", "valid_from").distinct().selectExpr(
        "*", "lead(valid_from) OVER (PARTITION BY num_rg ORDER BY valid_from) AS valid_to",
        "row_number() OVER (PARTITION BY num_rg ORDER BY valid_from) > 1 AS reissued")
    dated = scratch.save(versions.join(dates, ["num_rg", "valid_from"], "left"))
    reissued = dated.where("reissued")
    for name in CARD_TEXT:
        before = dated.where("valid_to IS NOT NULL").select(
            F.col("num_rg").alias("_rg"), F.col("valid_to").alias("_at"), F.col(name).alias("_text"), F.lit(True).alias(f"_had_{name}")).distinct()
        reissued = reissued.join(before, (F.col("num_rg") == F.col("_rg")) & (F.col("valid_from") == F.col("_at"))
                                 & F.col(name).eqNullSafe(F.col("_text")), "left").drop("_rg", "_at", "_text")
    changed = F.array_compact(F.array(*[F.when(F.col(f"_had_{name}").isNull(), F.lit(name)) for name in CARD_TEXT]))
    columns = ["num_rg", "valid_from", "valid_to", *CARD_TEXT]
    others = dated.where("reissued IS NOT TRUE").select(*columns, F.array().cast("array<string>").alias("changed"))
    return reissued.select(*columns, changed.alias("changed")).unionByName(others)


def carry_ids(previous: DataFrame, current: DataFrame, load: int) -> DataFrame:
    """``(cluster, person_id, previous_ids)`` for each cluster of ``current``.

    ``previous`` has ``(record, person_id)`` and ``current`` ``(record, cluster)``.
    The heir of an ID is the cluster with most of its records, and a cluster takes
    the ID that it shares most records with among those it is heir of.  Ties go to
    the smallest cluster and the smallest ID.  A cluster that inherits none gets its
    own name followed by ``#`` and the number of the ``load``.  ``previous_ids`` are
    all IDs that share a record with it.
    """
    shared = ScratchTables(current.sparkSession, "person-ids").save(
        current.join(previous, "record").groupBy("cluster", "person_id").agg(F.count(F.lit(1)).alias("n")))
    heirs = shared.groupBy("person_id").agg(F.min(F.struct(-F.col("n"), "cluster")).alias("heir")).select(
        "person_id", F.col("heir.cluster").alias("cluster"), F.lit(True).alias("is_heir"))
    taken = shared.join(heirs, ["person_id", "cluster"], "left").groupBy("cluster").agg(
        F.min(F.when(F.col("is_heir"), F.struct(-F.col("n"), "person_id")))["person_id"].alias("person_id"),
        F.array_sort(F.collect_set("person_id")).alias("previous_ids"))
    fresh = F.concat("cluster", F.lit(f"#{load}"))
    return current.select("cluster").distinct().join(taken, "cluster", "left").select(
        "cluster", F.coalesce("person_id", fresh).alias("person_id"),
        F.coalesce("previous_ids", F.array().cast("array<string>")).alias("previous_ids"))


def stable_person_ids(spark: SparkSession, previous_dir: str, current_dir: str) -> DataFrame:
    """The person ID of every cluster in ``current_dir``, carried over from a first load of ``previous_dir``."""
    previous = person_entity_clusters(spark, previous_dir).select("record", F.concat("cluster", F.lit("#1")).alias("person_id"))
    return carry_ids(previous, person_entity_clusters(spark, current_dir), load=2)
