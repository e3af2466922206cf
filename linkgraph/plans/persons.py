"""The merged person table: tax registry plus the latest civil ID cards.

Cards are the civil rows from the ``DETRAN`` origin with a card number; per
card number only the latest-issued rows are kept (ties all stay).  Civil text
is upper-cased with accents folded.  A tax row and a card pair up when the
card's tax ID, zero-padded to 11 characters, equals the tax ID (reason
``CPF``), or - for cards whose tax ID is exactly ``''`` - when name, mother's
name and birth date agree (reason ``NOME NOME_MAE DT_NASCIMENTO``).  Tax rows
and cards in no pair are kept with the other side NULL.  Each row gets a
content ID and the watchlist flag ``sensivel``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.functions import content_id, fold_upper, pad_key
from linkgraph.operators.resolve import MatchRule, MergeSpec, flag_listed, latest_per_key, merge_registries
from linkgraph.plans.staging import staged
from linkgraph.sources import read_table

TAX_COLUMNS = (
    "num_cpf", "nome", "nome_mae", "data_nascimento", "ind_sexo", "num_titulo_eleitor",
    "tipo_logradouro", "descr_logradouro", "num_logradouro", "descr_complemento_logradouro",
    "nome_bairro", "num_cep", "nome_municipio", "sigla_uf", "num_ddd", "num_telefone", "num_fax",
    "se_estrangeiro", "nome_pais_nacionalidade", "cod_situacao_cadastral",
    "descr_situacao_cadastral", "data_situacao_cadastral", "data_inscricao", "ano_obito",
    "ano_ultima_entrega_declaracao",
)
CARD_COLUMNS = (
    "num_rg", "nu_cpf_rg", "nome_rg", "nome_pai", "nome_mae_rg", "dt_expedicao_rg",
    "data_nascimento_rg", "naturalidade_rg", "documento_origem_rg", "endereco_rg",
    "nome_bairro_rg", "nome_municipio_rg", "sigla_uf_rg", "num_cep_rg",
)
PERSON_COLUMNS = TAX_COLUMNS + CARD_COLUMNS + ("motivo_juncao", "uuid", "sensivel")
# Identity columns of a merged row, in hashing order (the card's issue date is
# not part of it).
PERSON_ID_COLUMNS = (
    "num_rg", "nu_cpf_rg", "nome_rg", "nome_pai", "nome_mae_rg", "naturalidade_rg",
    "documento_origem_rg", "endereco_rg", "nome_bairro_rg", "nome_municipio_rg", "sigla_uf_rg",
    "num_cep_rg", "num_cpf", "nome", "data_nascimento", "ind_sexo", "nome_mae",
)
# Columns that the graph and the person reports use.
CORE_COLUMNS = (
    "num_cpf", "nome", "nome_mae", "data_nascimento", "ind_sexo", "sigla_uf", "num_rg", "nome_rg",
    "nome_pai", "nome_mae_rg", "motivo_juncao", "uuid", "sensivel",
)
REASON_BY_ID = "CPF"
REASON_BY_ATTRIBUTES = "NOME NOME_MAE DT_NASCIMENTO"

PERSON_MERGE = MergeSpec(
    left_key="num_cpf",
    right_key="num_rg",
    rules=(
        MatchRule(REASON_BY_ID, ("num_cpf",), ("nu_cpf_rg",)),
        MatchRule(
            REASON_BY_ATTRIBUTES,
            ("nome", "nome_mae", "data_nascimento"),
            ("nome_rg", "nome_mae_rg", "data_nascimento_rg"),
            right_filter="_nu_cpf_raw = ''",
        ),
    ),
    left_cols=TAX_COLUMNS,
    right_cols=CARD_COLUMNS,
)


def card_view(cards: DataFrame) -> DataFrame:
    """Civil columns renamed for the merge, text normalised."""
    f: dict[str, Column] = {
        "num_rg": F.col("nu_rg"),
        "nu_cpf_rg": pad_key(F.col("nu_cpf")),
        "nome_rg": fold_upper(F.col("no_cidadao")),
        "nome_pai": fold_upper(F.col("no_paicidadao")),
        "nome_mae_rg": fold_upper(F.col("no_maecidadao")),
        "dt_expedicao_rg": F.col("dt_expedicao_carteira"),
        "data_nascimento_rg": F.col("dt_nascimento"),
        "naturalidade_rg": fold_upper(F.col("naturalidade")),
        "documento_origem_rg": fold_upper(F.col("documento_origem")),
        "endereco_rg": fold_upper(F.col("endereco")),
        "nome_bairro_rg": fold_upper(F.col("bairro")),
        "nome_municipio_rg": fold_upper(F.col("municipio")),
        "sigla_uf_rg": fold_upper(F.col("uf")),
        "num_cep_rg": F.col("cep"),
    }
    return cards.select(*[c.alias(n) for n, c in f.items()], F.col("nu_cpf").alias("_nu_cpf_raw"), "_rid")


def latest_cards(civil: DataFrame) -> DataFrame:
    """Latest-issued ``DETRAN`` cards per card number (input already filtered to the origin)."""
    return latest_per_key(civil, ["nu_rg"], "dt_expedicao_carteira")


def _with_joined_id_text(cards: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """``cards`` with neighbouring identity columns that ``columns`` lacks joined into one text, and the identity columns then.

    A content ID hashes the joined text of its columns, so it stays the same.
    """
    rest = [c for c in PERSON_ID_COLUMNS if c in CARD_COLUMNS[CARD_COLUMNS.index("naturalidade_rg"):] and c not in columns]
    if not rest:
        return cards, list(PERSON_ID_COLUMNS)
    at = PERSON_ID_COLUMNS.index(rest[0])
    assert PERSON_ID_COLUMNS[at:at + len(rest)] == tuple(rest)
    ids = [*PERSON_ID_COLUMNS[:at], "_id_text", *PERSON_ID_COLUMNS[at + len(rest):]]
    return cards.withColumn("_id_text", F.concat_ws("", *rest)).drop(*rest), ids


def merge_persons(tax: DataFrame, cards: DataFrame, watchlist: DataFrame,
                  materialize=None, columns: Sequence[str] = PERSON_COLUMNS) -> DataFrame:
    """Merge tax rows with latest cards (see the module docstring).

    ``tax`` has the tax columns and ``_rid``; ``cards`` is the output of
    :func:`latest_cards` (civil columns and ``_rid``).  The result has
    ``columns`` plus ``_rid``; only what they need is moved.
    """
    right, id_columns = _with_joined_id_text(card_view(cards), columns)
    needed = {*columns, *id_columns}
    spec = replace(PERSON_MERGE, left_cols=tuple(c for c in TAX_COLUMNS if c in needed),
                   right_cols=tuple(c for c in (*CARD_COLUMNS, "_id_text") if c in needed))
    merged = merge_registries(tax.select(*spec.left_cols, "_rid"), right, spec, materialize)
    merged = merged.withColumn("uuid", content_id(merged, id_columns))
    flagged = flag_listed(merged, watchlist, "num_cpf", "cpf")
    return flagged.select(*columns, "_rid")


def merged_persons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merged persons straight from the raw tables (lazy)."""
    tax = read_table(spark, source_dir, "tax_registry", with_row_id=True)
    civil = staged(spark, source_dir, "civil_registry").filter(F.col("nu_rg").isNotNull())
    watchlist = read_table(spark, source_dir, "watchlist")
    return merge_persons(tax, latest_cards(civil), watchlist)
