"""Jobs over a source folder: each takes ``(spark, source_dir)`` and returns a DataFrame.

Jobs that the pipeline persists (staged tables, merged persons, vertex and
edge tables) are served from a :class:`~linkgraph.plans.workspace.Workspace`
under the shared checkpoint folder.  Within one Spark application a workspace
is reused for the same source folder as long as the source files are
unchanged (same names, sizes and modification times), so the graph is built
once and every report reads its Parquet tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkgraph.plans.graph import EDGE_TABLES, ROOT_INSTITUTION_KEY, VERTEX_TABLES, new_workspace
from linkgraph.plans.persons import PERSON_COLUMNS
from linkgraph.plans.staging import STAGED_TABLES
from linkgraph.plans.workspace import Workspace
from linkgraph.sources.files import source_fingerprint

_WORKSPACES: dict[tuple, Workspace] = {}


def workspace(spark: SparkSession, source_dir: str, **params) -> Workspace:
    """The application's workspace for ``source_dir`` and ``params`` (created on first use)."""
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"),
           source_fingerprint(spark, source_dir), *sorted(params.items()))
    ws = _WORKSPACES.get(key)
    if ws is None:
        ws = new_workspace(spark, source_dir, **params)
        _WORKSPACES[key] = ws
    return ws


def _counts(spark: SparkSession, rows: list[tuple[str, int]]) -> DataFrame:
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())])
    return spark.createDataFrame(rows, schema)


def stage_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the ten staged tables and report their row counts."""
    ws = workspace(spark, source_dir)
    rows = [(t.name, ws.table(f"staged_{t.name}").count()) for t in STAGED_TABLES]
    return _counts(spark, rows)


def merge_persons(spark: SparkSession, source_dir: str) -> DataFrame:
    """The merged person table (tax registry with latest civil cards)."""
    return workspace(spark, source_dir).table("pessoa_fisica_base").select(*PERSON_COLUMNS)


def _vertex(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return workspace(spark, source_dir).table(name).drop("_rid")
    job.__name__ = f"{name}_vertices"
    job.__doc__ = f"The ``{name}`` vertex table."
    return job


person_vertices = _vertex("pessoa_fisica")
company_vertices = _vertex("empresa")
vehicle_vertices = _vertex("veiculo")
fine_vertices = _vertex("multa")
case_vertices = _vertex("documento")
office_vertices = _vertex("orgao")
party_vertices = _vertex("personagem")


def _tagged(ws: Workspace, names: list[str]) -> DataFrame:
    return reduce(DataFrame.unionByName, [
        ws.table(n).select("id", "src", "dst", "label", F.lit(n).alias("edge_table")) for n in names])


def partner_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Responsible-person and partnership edges, one frame."""
    ws = workspace(spark, source_dir)
    return ws.table("socio_responsavel").unionByName(ws.table("socio"), allowMissingColumns=True).select(
        "id", "src", "dst", "label", "dt_inicio", "dt_fim", "tipo_socio")


def vehicle_fine_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ownership and offence edges of vehicles and fines, tagged with their table."""
    return _tagged(workspace(spark, source_dir),
                   ["pessoa_multa", "veiculo_multa", "pessoa_veiculo", "empresa_veiculo", "empresa_multa"])


def case_link_edges(spark: SparkSession, source_dir: str, root_key: str = ROOT_INSTITUTION_KEY) -> DataFrame:
    """Person-party, party-case, case-office and office-root edges, tagged with their table.

    ``root_key`` is the company ID of the institution that all offices belong to.
    """
    params = {} if root_key == ROOT_INSTITUTION_KEY else {"root_key": root_key}
    return _tagged(workspace(spark, source_dir, **params),
                   ["pessoa_personagem", "personagem_documento", "documento_orgao", "orgao_raiz"])


def mother_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candidate-mother edges."""
    return workspace(spark, source_dir).table("pessoa_mae")


def father_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candidate-father edges."""
    return workspace(spark, source_dir).table("pessoa_pai")


def employment_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employment edges."""
    return workspace(spark, source_dir).table("vinculo_trabalhista")


__all__ = [
    "EDGE_TABLES", "VERTEX_TABLES", "workspace", "stage_sources", "merge_persons",
    "person_vertices", "company_vertices", "vehicle_vertices", "fine_vertices", "case_vertices",
    "office_vertices", "party_vertices", "partner_edges", "vehicle_fine_edges", "case_link_edges",
    "mother_edges", "father_edges", "employment_edges",
]
