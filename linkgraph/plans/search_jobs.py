"""Search collections built from the staged tables and graph, plus index, lookup and push."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkgraph.operators import search as S
from linkgraph.plans.graph import staged_rows
from linkgraph.plans.jobs import workspace
from linkgraph.plans.vessels import staged_vessels, vessel_rows
from linkgraph.plans.workspace import Workspace
from linkgraph.sources import new_run_dir, read_table
from linkgraph.sources.files import path_exists

VEHICLE_COLLECTION = S.CollectionSpec(
    "veiculo", text=("proprietario", "marca_modelo", "cor", "cpfcnpj", "descricao"),
    exact=("placa", "renavam", "ano_fabric", "ano_modelo", "chassi"))
CASE_COLLECTION = S.CollectionSpec(
    "documento", text=("cldc_ds_hierarquia",), multi_text=("ds_info_personagem",), exact=("nr_externo", "nr_mp"))
COMPANY_COLLECTION = S.CollectionSpec(
    "empresa", text=("nome_fantasia", "razao_social", "responsavel", "municipio"),
    exact=("cnpj", "cpf_responsavel", "uf"))
PERSON_COLLECTION = S.CollectionSpec(
    "pessoa", text=("nome", "nome_rg", "nome_mae", "nome_pai"), exact=("cpf", "rg", "sexo", "uf"))

SEX_NAMES = {"M": "Masculino", "F": "Feminino"}
SEX_UNKNOWN = "Indisponivel"


def vehicle_docs(ws: Workspace) -> DataFrame:
    v = staged_rows(ws, "vehicles")
    descricao = F.concat(F.trim("marca_modelo"), F.lit(" "), F.trim("descricao_cor"), F.lit(" "),
                         F.col("fabric"), F.lit("/"), F.col("modelo"), F.lit(" "), F.col("placa"))
    return v.select("uuid", "proprietario", "placa", "renavam", "marca_modelo",
                    F.col("descricao_cor").alias("cor"), F.col("cpfcgc").alias("cpfcnpj"),
                    F.col("fabric").alias("ano_fabric"), F.col("modelo").alias("ano_modelo"), "chassi",
                    F.lit("Veiculo").alias("label"), descricao.alias("descricao"))


def case_docs(ws: Workspace) -> DataFrame:
    parties = ws.table("personagem")
    info = F.concat(F.col("tppe_descricao"), F.lit(" - "), F.col("cpfcnpj"), F.lit(" - "), F.col("pess_nm_pessoa"))
    # Deduplicate (case, text) pairs before collecting, so a case with many
    # parties ships only its distinct descriptions.
    per_case = (parties.select("pers_docu_dk", info.alias("info")).distinct()
                .groupBy("pers_docu_dk").agg(F.array_sort(F.collect_list("info")).alias("ds_info_personagem")))
    cases = ws.table("documento")
    return cases.join(per_case, cases["docu_dk"] == per_case["pers_docu_dk"]).select(
        "uuid", "cdorgao", "cldc_ds_hierarquia", "docu_dk", "dt_cadastro", "nr_externo", "nr_mp",
        "ds_info_personagem", F.lit("Documento").alias("label"))


def company_docs(ws: Workspace) -> DataFrame:
    companies = staged_rows(ws, "companies")
    tax = staged_rows(ws, "tax_registry").select(F.col("num_cpf").alias("_cpf"), F.col("nome").alias("responsavel"))
    return (companies.join(tax, F.col("num_cpf_responsavel") == F.col("_cpf"))
            .select("uuid", "nome_fantasia", F.col("nome").alias("razao_social"), "responsavel",
                    F.col("num_cnpj").alias("cnpj"), F.col("num_cpf_responsavel").alias("cpf_responsavel"),
                    F.col("nome_municipio").alias("municipio"), F.col("sigla_uf").alias("uf"),
                    F.lit("Empresa").alias("label")))


def person_docs(ws: Workspace) -> DataFrame:
    p = ws.table("pessoa_fisica")
    listed = read_table(ws.spark, ws.source_dir, "watchlist").select(F.col("cpf").alias("_listed")).distinct()
    sexo = F.when(F.col("ind_sexo") == "M", F.lit(SEX_NAMES["M"])).when(
        F.col("ind_sexo") == "F", F.lit(SEX_NAMES["F"])).otherwise(F.lit(SEX_UNKNOWN))
    return (p.join(listed, p["num_cpf"] == listed["_listed"], "left")
            .select("uuid", F.col("num_cpf").alias("cpf"), F.col("num_rg").alias("rg"),
                    F.concat(F.date_format("data_nascimento", "yyyy-MM-dd"), F.lit("T00:00:00Z")).alias("dt_nasc"),
                    "nome", "nome_rg", "nome_mae", "nome_pai", sexo.alias("sexo"),
                    F.col("sigla_uf").alias("uf"), F.col("_listed").isNotNull().alias("sensivel"),
                    F.lit("Pessoa").alias("label")))


def vehicle_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicle collection with a one-line description."""
    return vehicle_docs(workspace(spark, source_dir))


def case_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Case collection with each case's set of party descriptions."""
    return case_docs(workspace(spark, source_dir))


def company_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Company collection with the responsible person's tax-registry name."""
    return company_docs(workspace(spark, source_dir))


def person_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Person collection with decoded sex, formatted birth date and watchlist flag."""
    return person_docs(workspace(spark, source_dir))


def pack_party_info(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each case's party set packed into one text column and unpacked again."""
    docs = case_docs(workspace(spark, source_dir))
    packed = docs.select("docu_dk", S.pack_multivalued(F.col("ds_info_personagem")).alias("packed"))
    return packed.select("docu_dk", "packed", S.unpack_multivalued(F.col("packed")).alias("unpacked"))


def conform_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Person documents with the key required, one per key, and declared field types."""
    docs = person_docs(workspace(spark, source_dir))
    order = ["cpf", "rg", "dt_nasc", "nome", "nome_rg", "nome_mae", "nome_pai", "sexo", "uf"]
    one = S.one_per_key(docs, "uuid", order)
    return one.select(
        "uuid", "cpf", "rg", F.to_timestamp_ntz(F.substring("dt_nasc", 1, 10), F.lit("yyyy-MM-dd")).alias("dt_nasc"),
        "nome", "nome_rg", "nome_mae", "nome_pai", "sexo", "uf", F.col("sensivel").cast("boolean"), "label")


def _collections(ws: Workspace):
    return [(vehicle_docs(ws), VEHICLE_COLLECTION), (case_docs(ws), CASE_COLLECTION),
            (company_docs(ws), COMPANY_COLLECTION), (person_docs(ws), PERSON_COLLECTION)]


def index_table(ws: Workspace) -> DataFrame:
    if "term_index" not in ws.builders:
        ws.builders["term_index"] = lambda w: S.term_index(_collections(w))
    return ws.table("term_index")


def term_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings over the four collections."""
    return index_table(workspace(spark, source_dir))


def lookup_documents(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Ten best person documents for each watchlist name."""
    ws = workspace(spark, source_dir)
    names = read_table(spark, source_dir, "watchlist").where(
        F.col("nome").isNotNull() & (F.trim(F.col("nome")) != "")).select(F.col("nome").alias("query")).distinct()
    queries = names.select("query", F.explode(S.tokens(F.col("query"))).alias("term"))
    postings = index_table(ws).where((F.col("collection") == "pessoa") & (F.col("field") == "nome"))
    lists = f"pessoa_top_{k}"
    ws.builders.setdefault(lists, lambda _: S.top_lists(postings, k))
    return S.lookup(postings, queries, k, ws.table(lists))


PUSH_SCHEMA = T.StructType([T.StructField("collection", T.StringType()),
                            T.StructField("documents", T.LongType()),
                            T.StructField("committed", T.BooleanType())])


def push_search_collections(spark: SparkSession, source_dir: str, batch_size: int = 100_000,
                            root: str | None = None) -> DataFrame:
    """Write the five search collections for bulk loading, with one commit each, and report their sizes.

    A collection is a folder of JSON-lines files of up to ``batch_size`` documents
    under ``root`` (a fresh shared folder by default), one document per key.
    Spark retries failed batches and marks the folder once all are there.  To post
    to a running service instead, see :func:`linkgraph.operators.sink.push_documents`.
    """
    ws = workspace(spark, source_dir)
    root = root or new_run_dir(spark, "search")
    collections = [(spec.name, df) for df, spec in _collections(ws)] + [("embarcacao", vessel_rows(staged_vessels(ws)))]
    rows = []
    for name, df in collections:
        one = S.one_per_key(df, "uuid", [c for c in df.columns if c != "uuid"])
        folder = f"{root}/{name}"
        one.write.mode("overwrite").option("maxRecordsPerFile", batch_size).json(folder)
        rows.append((name, spark.read.schema("uuid string").json(folder).count(), path_exists(spark, f"{folder}/_SUCCESS")))
    return spark.createDataFrame(rows, PUSH_SCHEMA)
