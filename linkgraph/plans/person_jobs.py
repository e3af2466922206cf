"""Jobs about persons across registries: consolidated records and ties within a case."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.functions import fold_upper
from linkgraph.plans.graph_jobs import entity_clusters
from linkgraph.plans.graph import person_rows
from linkgraph.plans.jobs import workspace
from linkgraph.plans.workspace import Workspace
from linkgraph.sources import read_table


def resolved_person_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """One record per person cluster: its registry keys, best-known name, mother and birth date, watchlist flag.

    Names and dates come from the tax registry if it has them, then from the
    latest card, then from case persons.
    """
    ws = workspace(spark, source_dir)
    watchlist = read_table(spark, source_dir, "watchlist").select(F.col("cpf").alias("tax_id")).distinct()
    tax = ws.table("staged_tax_registry").select(
        F.concat(F.lit("tax:"), "num_cpf").alias("record"), F.lit(0).alias("place"), F.col("num_cpf").alias("tax_id"),
        "nome", "nome_mae", "data_nascimento").join(watchlist.withColumn("listed", F.lit(1)), "tax_id", "left")
    cards = ws.table("latest_cards").select(
        F.concat(F.lit("card:"), "nu_rg").alias("record"), F.lit(1).alias("place"), F.col("nu_rg").alias("card"),
        F.col("dt_expedicao_carteira").alias("issued"), fold_upper("no_cidadao").alias("nome"),
        fold_upper("no_maecidadao").alias("nome_mae"), F.col("dt_nascimento").alias("data_nascimento"))
    parties = read_table(spark, source_dir, "party_people").where(F.col("pesf_pess_dk").isNotNull()).select(
        F.concat(F.lit("party:"), F.col("pess_dk").cast("string")).alias("record"), F.lit(2).alias("place"),
        F.col("pess_dk").alias("party"), F.col("pesf_nm_pessoa_fisica").alias("nome"),
        F.col("pesf_nm_mae").alias("nome_mae"), F.col("pesf_dt_nasc").alias("data_nascimento"))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (tax, cards, parties))

    # Time since issue sorts the latest card first.
    age = F.expr("timestamp_ntz'2100-01-01 00:00:00' - issued")

    def best(name: str):
        value = F.col(name)
        known = value.isNotNull() & (value.cast("string") != "")
        order = F.struct("place", "tax_id", age.isNull().alias("undated"), age.alias("age"), "card", "party", value.alias("value"))
        return F.min(F.when(known, order))["value"].alias(name)

    def keys(name: str):
        return F.array_sort(F.collect_set(name))

    return rows.join(entity_clusters(ws), "record").groupBy("cluster").agg(
        keys("tax_id").alias("tax_ids"), keys("card").alias("card_numbers"), keys("party").alias("party_keys"),
        best("nome"), best("nome_mae"), best("data_nascimento"),
        F.coalesce(F.max("listed"), F.lit(0)).alias("sensivel"))


def _case_members(ws: Workspace) -> DataFrame:
    """``(docu_dk, cpf, first, last)``: the taxpayers linked to a case's parties.

    ``first`` and ``last`` are the smallest and largest party person that a
    taxpayer is linked to there.
    """
    parties = ws.table("staged_case_parties").select(F.col("pers_docu_dk").alias("docu_dk"), F.col("pers_pess_dk").alias("pess"))
    links = ws.table("case_person_links").select("uuid", F.col("pesf_pess_dk").alias("pess"))
    return (links.join(_taxpayers(ws), "uuid").select("cpf", "pess").distinct().join(parties, "pess")
            .groupBy("docu_dk", "cpf").agg(F.min("pess").alias("first"), F.max("pess").alias("last")))


def _taxpayers(ws: Workspace) -> DataFrame:
    return person_rows(ws).where(F.col("num_cpf").isNotNull()).select(
        "uuid", F.col("num_cpf").alias("cpf")).distinct()


def _shared_companies(members: DataFrame, links: DataFrame, tie: str) -> DataFrame:
    """Pairs of a case's members linked to the same companies, with the number of those companies."""
    placed = members.join(links, "cpf")
    a, b = (placed.select("docu_dk", "company", F.col("cpf").alias(f"cpf_{side}"), F.col("first").alias(f"first_{side}"),
                          F.col("last").alias(f"last_{side}")) for side in "ab")
    return (a.join(b, ["docu_dk", "company"]).where("cpf_a < cpf_b").where(_DIFFERENT_PARTIES)
            .groupBy("docu_dk", "cpf_a", "cpf_b").agg(F.count(F.lit(1)).alias("companies"))
            .select("docu_dk", "cpf_a", "cpf_b", F.lit(tie).alias("tie"), "companies"))


#: Two members have different party persons unless both have only one, the same.
_DIFFERENT_PARTIES = "least(first_a, first_b) < greatest(last_a, last_b)"


def case_party_ties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons behind different parties of one case who share a company or an employer, or may be parent and child.

    Members of a case meet only at a company that both are linked to, so neither
    a case with many parties nor a large employer is compared pair by pair.
    """
    ws = workspace(spark, source_dir)
    people = _taxpayers(ws)

    def company_links(*tables: str) -> DataFrame:
        edges = reduce(DataFrame.unionByName, [ws.table(t).select(F.col("src").alias("uuid"), F.col("dst").alias("company"))
                                               for t in tables])
        return edges.join(people, "uuid").select("cpf", "company").distinct()

    members = _case_members(ws)
    kin = ws.table("pessoa_mae").select("src", "dst").unionByName(ws.table("pessoa_pai").select("src", "dst"))
    kin = (kin.join(people.select(F.col("uuid").alias("src"), F.col("cpf").alias("a")), "src")
           .join(people.select(F.col("uuid").alias("dst"), F.col("cpf").alias("b")), "dst").where("a <> b")
           .select(F.least("a", "b").alias("cpf_a"), F.greatest("a", "b").alias("cpf_b")).distinct())
    a, b = (members.select("docu_dk", F.col("cpf").alias(f"cpf_{side}"), F.col("first").alias(f"first_{side}"),
                           F.col("last").alias(f"last_{side}")) for side in "ab")
    family = kin.join(a, "cpf_a").join(b, ["docu_dk", "cpf_b"]).where(_DIFFERENT_PARTIES).select(
        "docu_dk", "cpf_a", "cpf_b", F.lit("family").alias("tie"), F.lit(0).cast("long").alias("companies"))
    return (_shared_companies(members, company_links("socio_responsavel", "socio"), "business")
            .unionByName(_shared_companies(members, company_links("vinculo_trabalhista"), "work"))
            .unionByName(family))
