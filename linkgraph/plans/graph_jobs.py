"""Jobs over the assembled graph: checks, flags, degrees, components, ranks, chains."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.operators import graph as G
from linkgraph.operators import iterative as I
from linkgraph.operators.components import component_labels, update_components
from linkgraph.plans.graph import EDGE_TABLES, VERTEX_TABLES, person_rows, staged_rows
from linkgraph.plans.jobs import workspace
from linkgraph.plans.workspace import Workspace
from linkgraph.sources import read_table

KINSHIP_TABLES = ("pessoa_mae", "pessoa_pai")
DATED_TABLES = ("socio", "vinculo_trabalhista")
FLAG_ID_LABELS = ("Pessoa", "Empresa", "Veiculo", "Embarcacao")


def _vertex_tables(ws: Workspace) -> dict[str, DataFrame]:
    return {n: ws.table(n) for n in VERTEX_TABLES}


def _edge_tables(ws: Workspace) -> dict[str, DataFrame]:
    return {n: ws.table(n) for n in EDGE_TABLES}


def assembled(ws: Workspace) -> DataFrame:
    """The assembled graph, read from the tables of the workspace."""
    return G.assemble_graph(_vertex_tables(ws), _edge_tables(ws))


def _seeds(ws: Workspace) -> DataFrame:
    return ws.table("pessoa_fisica").where(F.col("sensivel") == 1).select(F.col("uuid").alias("id")).distinct()


def _flags(ws: Workspace) -> tuple[DataFrame, DataFrame]:
    if "flagged_vertices" not in ws.builders:
        vertices, edges = G.flag_neighbours(assembled(ws), _seeds(ws))
        ws.builders |= {"flagged_vertices": lambda _: vertices, "flagged_edges": lambda _: edges}
    return ws.table("flagged_vertices"), ws.table("flagged_edges")


def assemble_graph(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every vertex and edge row with shared role columns."""
    return assembled(workspace(spark, source_dir))


def dedupe_vertices(spark: SparkSession, source_dir: str) -> DataFrame:
    """One vertex per ID, as an importer ignoring duplicate nodes keeps it."""
    return G.dedupe_vertices(assembled(workspace(spark, source_dir)))


def check_graph_import(spark: SparkSession, source_dir: str) -> DataFrame:
    """Role-column, NULL, duplicate-ID and dangling-endpoint checks per table."""
    ws = workspace(spark, source_dir)
    return G.validate_graph(spark, _vertex_tables(ws), _edge_tables(ws))


def propagate_sensitive_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagged vertices (one hop from watchlisted persons) and flagged edges."""
    vertices, edges = _flags(workspace(spark, source_dir))
    v = vertices.select(F.lit("vertex").alias("kind"), F.col("id").alias("vertex_id"),
                        F.lit(None).cast("string").alias("src"), F.lit(None).cast("string").alias("dst"), "label")
    e = edges.select(F.lit("edge").alias("kind"), F.lit(None).cast("string").alias("vertex_id"), "src", "dst", "label")
    return v.unionByName(e)


def flagged_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """IDs of flagged persons, companies, vehicles and vessels, written as CSV per label."""
    ws = workspace(spark, source_dir)
    vertices, _ = _flags(ws)
    ids = vertices.where(F.col("label").isin(*FLAG_ID_LABELS)).select("label", "id").distinct()
    ids.write.mode("overwrite").partitionBy("label").csv(ws.path("flagged_ids_csv"))
    return ids


def graph_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row and ID counts per element, table and label."""
    return G.graph_summary(assembled(workspace(spark, source_dir)))


def vertex_degrees(spark: SparkSession, source_dir: str) -> DataFrame:
    """In- and out-degree of every vertex."""
    return G.vertex_degrees(assembled(workspace(spark, source_dir)))


def sensitive_neighbourhood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Direct neighbours of watchlisted persons, by neighbour label."""
    ws = workspace(spark, source_dir)
    return G.neighbourhood_profile(assembled(ws), _seeds(ws))


def graph_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected components of the graph, ignoring direction."""
    g = assembled(workspace(spark, source_dir))
    return I.connected_components(G.vertex_ids(g), G.edge_rows(g))


def components_after_load(spark: SparkSession, source_dir: str, since: str = "2020-01-01") -> DataFrame:
    """Connected components kept up to date: those without the stakes and jobs begun from ``since`` on, then with them."""
    ws = workspace(spark, source_dir)
    idmap, seed = I.hashed_ids(G.vertex_ids(assembled(ws)))
    begun = F.coalesce(F.col("dt_inicio") >= F.lit(since).cast("timestamp_ntz"), F.lit(False))
    dated = [ws.table(name) for name in DATED_TABLES]
    early = [df.where(~begun) for df in dated] + [ws.table(name) for name in EDGE_TABLES if name not in DATED_TABLES]
    before, added = (I.hashed_edges(reduce(DataFrame.unionByName, [df.select("src", "dst") for df in tables]), idmap, seed).toDF("a", "b")
                     for tables in (early, [df.where(begun) for df in dated]))
    return I.named_components(idmap, update_components(component_labels(before), added, added))


def vertex_pagerank(spark: SparkSession, source_dir: str) -> DataFrame:
    """PageRank of every vertex over directed edges."""
    g = assembled(workspace(spark, source_dir))
    return I.pagerank(G.vertex_ids(g), G.edge_rows(g))


def k_hop_flag_reach(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """Vertices within ``k`` undirected hops of a watchlisted person."""
    ws = workspace(spark, source_dir)
    g = assembled(ws)
    idmap = I.dense_ids(G.vertex_ids(g), in_order=False)
    pairs = I.undirected_pairs(None, I.to_dense(G.edge_rows(g).select("src", "dst"), idmap, ["src", "dst"]))
    reached = I.reach_within(I.to_dense(_seeds(ws), idmap, ["id"]), pairs, k)
    return I.from_dense(reached, idmap, ["id"]).select("id", F.col("hops").cast("int"), "seeds")


def _kinship(ws: Workspace) -> DataFrame:
    return ws.table("pessoa_mae").unionByName(ws.table("pessoa_pai"))


def lineage_depth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Longest chain of candidate ancestors and the number of distinct ancestors."""
    links = _kinship(workspace(spark, source_dir)).select(F.col("src").alias("start"), F.col("dst").alias("end"))
    depth = I.longest_upward_path(links)
    ancestors = I.shortest_chains(links).groupBy(F.col("start").alias("node")).agg(
        F.count(F.lit(1)).alias("ancestors"))
    return depth.join(ancestors, "node").select(
        F.col("node").alias("uuid"), F.col("depth").cast("int"), "ancestors")


def sibling_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of persons sharing a candidate mother."""
    e = workspace(spark, source_dir).table("pessoa_mae").select("src", "dst").distinct()
    a = e.select(F.col("src").alias("child_a"), F.col("dst").alias("mother"))
    b = e.select(F.col("src").alias("child_b"), F.col("dst").alias("mother"))
    return a.join(b, "mother").where(F.col("child_a") < F.col("child_b")).select("child_a", "child_b", "mother")


def grandparent_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two chained candidate-parent hops."""
    e = _kinship(workspace(spark, source_dir)).select("src", "dst", "parentesco").distinct()
    first = e.select(F.col("src").alias("child"), F.col("dst").alias("parent"), F.col("parentesco").alias("p1"))
    second = e.select(F.col("src").alias("parent"), F.col("dst").alias("grandparent"), F.col("parentesco").alias("p2"))
    return first.join(second, "parent").select(
        "child", "parent", "grandparent", F.concat_ws("-", "p1", "p2").alias("path")).distinct()


def case_linked_persons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per case with parties: its party count and the distinct persons linked to them."""
    ws = workspace(spark, source_dir)
    parties = ws.table("personagem").select(F.col("uuid").alias("party"), "pers_docu_dk")
    cases = ws.table("documento").select("docu_dk")
    per_case = parties.join(cases, parties["pers_docu_dk"] == cases["docu_dk"]).select("docu_dk", "party")
    counts = per_case.groupBy("docu_dk").agg(F.count(F.lit(1)).alias("parties"))
    links = ws.table("pessoa_personagem").select(F.col("src").alias("person"), F.col("dst").alias("party"))
    linked = (per_case.select("docu_dk", "party").distinct().join(links, "party")
              .groupBy("docu_dk").agg(F.countDistinct("person").alias("linked_persons")))
    return counts.join(linked, "docu_dk", "left").select(
        "docu_dk", "parties", F.coalesce("linked_persons", F.lit(0)).alias("linked_persons"))


def entity_clusters(ws: Workspace) -> DataFrame:
    """``(record, cluster)`` of all person records, materialised once per workspace."""
    ws.builders.setdefault("person_clusters", _cluster_records)
    return ws.table("person_clusters")


def person_entity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tax records, ID cards and case persons grouped by all merge and linkage pairs."""
    return entity_clusters(workspace(spark, source_dir))


def _cluster_records(ws: Workspace) -> DataFrame:
    tax = staged_rows(ws, "tax_registry").select(F.concat(F.lit("tax:"), "num_cpf").alias("id"))
    cards = staged_rows(ws, "civil_registry").select(F.concat(F.lit("card:"), "nu_rg").alias("id"))
    people = read_table(ws.spark, ws.source_dir, "party_people").where(F.col("pesf_pess_dk").isNotNull())
    parties = people.select(F.concat(F.lit("party:"), F.col("pess_dk").cast("string")).alias("id"))
    records = tax.unionByName(cards).unionByName(parties).where(F.col("id").isNotNull()).distinct()

    persons = person_rows(ws).select(
        "uuid", F.concat(F.lit("tax:"), "num_cpf").alias("t"), F.concat(F.lit("card:"), "num_rg").alias("c"))
    merge_links = persons.where(F.col("t").isNotNull() & F.col("c").isNotNull()).select(
        F.col("t").alias("src"), F.col("c").alias("dst"))
    party_links = ws.table("case_person_links").select(
        "uuid", F.concat(F.lit("party:"), F.col("pesf_pess_dk").cast("string")).alias("p")).join(persons, "uuid")
    to_tax = party_links.where(F.col("t").isNotNull()).select(F.col("p").alias("src"), F.col("t").alias("dst"))
    to_card = party_links.where(F.col("c").isNotNull()).select(F.col("p").alias("src"), F.col("c").alias("dst"))
    edges = merge_links.unionByName(to_tax).unionByName(to_card)
    return I.connected_components(records, edges).select(
        F.col("id").alias("record"), F.col("component").alias("cluster"))


def company_ownership_closure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every direct and indirect company owner of each company, with the shortest chain length."""
    partners = read_table(spark, source_dir, "partners")
    stakes = partners.where(
        F.col("cnpj_socio").isNotNull() & (F.col("cnpj_socio") != "") &
        F.col("cnpj").isNotNull() & (F.col("cnpj") != "")
    ).select(F.col("cnpj_socio").alias("start"), F.col("cnpj").alias("end"))
    chains = I.shortest_chains(stakes)
    return chains.where(F.col("start") != F.col("end")).select(
        F.col("start").alias("owner"), F.col("end").alias("owned"), F.col("depth").cast("int"))
