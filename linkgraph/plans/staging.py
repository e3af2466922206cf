"""Staging: clean raw tables and give every row a content ID.

Each staged table is its raw table after the cleaning step it needs (header
lines dropped, one origin kept, lookups joined), plus ``uuid``, the content ID
over the table's identity columns.  Staging never removes repeated rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.functions import content_id, drop_header_rows, keep_source_rows
from linkgraph.operators.joins import bounded_broadcast
from linkgraph.sources import read_table

FINE_ID_COLUMNS = (
    "aa_inf", "cd_org_aut", "ds_org_aut", "autoinfra", "id_ntf_ar_aut_sm", "pl_vei_inf",
    "cd_inf", "dv_cd_inf", "desd_cd_inf", "ds_inf_tab", "tp_enq_tab", "pto_inf_tab",
    "cd_cls_agt", "nu_agt_inf", "dt_inf", "hr_inf", "localinfra", "tve_tab_descricao_marca",
    "descricao_especie", "descricao_categorias", "descricao_tipo", "descricao_cor",
    "dt_status_aut_sm",
)
CIVIL_ID_COLUMNS = (
    "base", "nu_rg", "dt_expedicao_carteira", "no_cidadao", "no_paicidadao", "no_maecidadao",
    "naturalidade", "dt_nascimento", "documento_origem", "nu_cpf", "endereco", "bairro",
    "municipio", "uf", "cep",
)


def lookups(spark: SparkSession, source_dir: str, kind: str) -> DataFrame:
    """Rows of one kind (``role``, ``class`` or ``office``) of the code table."""
    return read_table(spark, source_dir, "case_lookups").where(F.col("kind") == kind)


def _tax(spark, src):
    return read_table(spark, src, "tax_registry", with_row_id=True)


def _civil(spark, src):
    return keep_source_rows(read_table(spark, src, "civil_registry", with_row_id=True), "base", "DETRAN")


def _companies(spark, src):
    return read_table(spark, src, "companies", with_row_id=True)


def _partners(spark, src):
    return read_table(spark, src, "partners", with_row_id=True)


def _employments(spark, src):
    return read_table(spark, src, "employments", with_row_id=True)


def _vehicles(spark, src):
    return drop_header_rows(read_table(spark, src, "vehicles", with_row_id=True), "placa", "PLACA")


def _fines(spark, src):
    return drop_header_rows(read_table(spark, src, "fines", with_row_id=True), "cd_org_aut", "CD_ORG_AUT")


def _parties(spark, src):
    """Parties with a known role, its description, and the party's name and tax ID."""
    parties = read_table(spark, src, "case_parties", with_row_id=True)
    roles = bounded_broadcast(
        lookups(spark, src, "role").select(F.col("code").alias("_role"), F.col("descricao").alias("tppe_descricao")))
    people = read_table(spark, src, "party_people").select(
        F.col("pess_dk").alias("_pess"), "pess_nm_pessoa",
        F.col("pess_id_cadastro_receita").alias("cpfcnpj"))
    return (
        parties.join(roles, parties["pers_tppe_dk"] == roles["_role"], "inner")
        .join(people, parties["pers_pess_dk"] == people["_pess"], "left")
        .drop("_role", "_pess")
    )


def _offices(spark, src):
    return lookups(spark, src, "office").select(
        F.col("code").alias("cd_orgao"), F.col("descricao").alias("nm_orgao"),
        "nm_regiao", "nm_comarca", "nm_foro", "nm_tporgao",
        F.concat(F.lit("office:"), F.col("code").cast("string")).alias("_rid"))


def _cases(spark, src):
    """Cases with a known class, plus the class hierarchy text."""
    cases = read_table(spark, src, "legal_cases", with_row_id=True)
    classes = bounded_broadcast(
        lookups(spark, src, "class").select(F.col("code").alias("_class"), F.col("descricao").alias("cldc_ds_hierarquia")))
    return cases.join(classes, cases["docu_cldc_dk"] == classes["_class"], "inner").drop("_class")


@dataclass(frozen=True)
class StagedTable:
    name: str
    build: Callable[[SparkSession, str], DataFrame]
    id_columns: tuple[str, ...]


STAGED_TABLES: tuple[StagedTable, ...] = (
    StagedTable("tax_registry", _tax, ("num_cpf", "nome", "data_nascimento", "ind_sexo", "nome_mae")),
    StagedTable("civil_registry", _civil, CIVIL_ID_COLUMNS),
    StagedTable("companies", _companies, ("num_cnpj", "ind_matriz_filial", "nome")),
    StagedTable("partners", _partners, ("cnpj", "cpf_socio", "dt_inicio", "dt_fim")),
    StagedTable("employments", _employments, ("cnpj", "cpf", "dt_inicio", "dt_fim")),
    StagedTable("vehicles", _vehicles, ("placa", "renavam", "chassi")),
    StagedTable("fines", _fines, FINE_ID_COLUMNS),
    StagedTable("case_parties", _parties, ("pers_dk", "pers_pess_dk", "pers_tppe_dk")),
    StagedTable("offices", _offices, ("cd_orgao", "nm_orgao")),
    StagedTable("legal_cases", _cases, ("docu_dk", "docu_nr_externo", "docu_orgi_orga_dk_responsavel")),
)
STAGED = {t.name: t for t in STAGED_TABLES}


def staged(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One staged table as a lazy DataFrame, with ``uuid`` and ``_rid``."""
    spec = STAGED[name]
    df = spec.build(spark, source_dir)
    return df.withColumn("uuid", content_id(df, spec.id_columns))
