"""Declared schemas of the raw registry tables and their readers.

Every raw table is read with its declared schema, never an inferred one, so a
malformed file fails loudly instead of silently changing a column type.  A
table may be a single Parquet file or a folder of part files.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampNTZType()
_I = T.IntegerType()
_L = T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "tax_registry": _schema(
        ("num_cpf", _S), ("nome", _S), ("nome_mae", _S), ("data_nascimento", _TS),
        ("ind_sexo", _S), ("num_titulo_eleitor", _S), ("tipo_logradouro", _S),
        ("descr_logradouro", _S), ("num_logradouro", _S), ("descr_complemento_logradouro", _S),
        ("nome_bairro", _S), ("num_cep", _S), ("nome_municipio", _S), ("sigla_uf", _S),
        ("num_ddd", _S), ("num_telefone", _S), ("num_fax", _S), ("se_estrangeiro", _S),
        ("nome_pais_nacionalidade", _S), ("cod_situacao_cadastral", _S),
        ("descr_situacao_cadastral", _S), ("data_situacao_cadastral", _TS),
        ("data_inscricao", _TS), ("ano_obito", _I), ("ano_ultima_entrega_declaracao", _I),
    ),
    "civil_registry": _schema(
        ("base", _S), ("nu_rg", _S), ("dt_expedicao_carteira", _TS), ("no_cidadao", _S),
        ("no_paicidadao", _S), ("no_maecidadao", _S), ("naturalidade", _S),
        ("dt_nascimento", _TS), ("documento_origem", _S), ("nu_cpf", _S), ("endereco", _S),
        ("bairro", _S), ("municipio", _S), ("uf", _S), ("cep", _S),
    ),
    "watchlist": _schema(
        ("cpf", _S), ("nome", _S), ("cargo", _S), ("dt_inicio_exercicio", _TS),
        ("dt_fim_exercicio", _TS),
    ),
    "companies": _schema(
        ("num_cnpj", _S), ("ind_matriz_filial", _I), ("nome", _S), ("nome_fantasia", _S),
        ("num_cpf_responsavel", _S), ("data_abertura_estabelecimento", _TS),
        ("nome_municipio", _S), ("sigla_uf", _S),
    ),
    "partners": _schema(
        ("cnpj", _S), ("cpf_socio", _S), ("cnpj_socio", _S), ("dt_inicio", _TS),
        ("dt_fim", _TS), ("tipo_socio", _S),
    ),
    "employments": _schema(
        ("cnpj", _S), ("cpf", _S), ("dt_inicio", _TS), ("dt_fim", _TS), ("vinc_ativo", _S),
    ),
    "vehicles": _schema(
        ("placa", _S), ("renavam", _S), ("chassi", _S), ("fabric", _S), ("modelo", _S),
        ("descricao_cor", _S), ("cpfcgc", _S), ("marca_modelo", _S), ("proprietario", _S),
    ),
    "fines": _schema(
        ("aa_inf", _I), ("cd_org_aut", _S), ("ds_org_aut", _S), ("autoinfra", _S),
        ("id_ntf_ar_aut_sm", _S), ("pl_vei_inf", _S), ("cd_inf", _S), ("dv_cd_inf", _S),
        ("desd_cd_inf", _S), ("ds_inf_tab", _S), ("tp_enq_tab", _S), ("pto_inf_tab", _S),
        ("cd_cls_agt", _S), ("nu_agt_inf", _S), ("dt_inf", _TS), ("hr_inf", _S),
        ("localinfra", _S), ("tve_tab_descricao_marca", _S), ("descricao_especie", _S),
        ("descricao_categorias", _S), ("descricao_tipo", _S), ("descricao_cor", _S),
        ("dt_status_aut_sm", _TS), ("ident2", _S), ("nm_con_inf", _S),
    ),
    "legal_cases": _schema(
        ("docu_dk", _L), ("docu_nr_externo", _S), ("docu_ano", _I),
        ("docu_orgi_orga_dk_responsavel", _L), ("docu_nr_mp", _S),
        ("docu_dt_cadastro", _TS), ("docu_cldc_dk", _L),
    ),
    "case_parties": _schema(
        ("pers_dk", _L), ("pers_pess_dk", _L), ("pers_tppe_dk", _L), ("pers_docu_dk", _L),
        ("pers_dt_inicio", _TS), ("pers_dt_fim", _TS),
    ),
    "party_people": _schema(
        ("pess_dk", _L), ("pess_id_cadastro_receita", _S), ("pess_nm_pessoa", _S),
        ("pesf_pess_dk", _L), ("pesf_cpf", _S), ("pesf_nr_rg", _S),
        ("pesf_nm_pessoa_fisica", _S), ("pesf_nm_mae", _S), ("pesf_dt_nasc", _TS),
    ),
    "vessels": _schema(
        ("id_embarcacao", _L), ("ds_nome_embarcacao", _S), ("tipo_embarcacao", _S), ("cpf_cnpj", _S),
        ("situacao_embarcacao", _S), ("ult_obs_imp_doc_emb_gr_porte", _S), ("propr_armador_afret_atual", _S),
        ("construtor_casco", _S), ("ano_construcao", _S), ("nr_inscricao", _S),
    ),
    "case_lookups": _schema(
        ("code", _L), ("kind", _S), ("descricao", _S), ("nm_regiao", _S),
        ("nm_comarca", _S), ("nm_foro", _S), ("nm_tporgao", _S),
    ),
}


#: A source that starts so names a catalog database instead of a folder.
CATALOG_PREFIX = "catalog:"


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def row_id() -> Column:
    """A per-row key that depends only on the file and the row's position in it.

    It is stable across runs, task retries and partitionings, so IDs built from
    it are deterministic, and it tells apart rows whose contents are equal.
    """
    return F.concat(
        F.hex(F.xxhash64(F.col("_metadata.file_path"))),
        F.lit(":"),
        F.col("_metadata.row_index").cast("string"),
    )


#: Repeats of one row that a task writes out at once.
REPEATS = 4096


def with_content_ids(df: DataFrame) -> DataFrame:
    """``df`` with ``_rid``: a digest of the row's content and which of its repeats it is.

    Serves rows that have no place in a file, such as those of a view.  Repeats are
    counted where they lie before the counts are added up, and a row repeated very
    often is written out by many tasks.  The keys are the same however the view's
    query is run, because equal rows are interchangeable.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).withColumn("_from", F.lit(1).cast("long"))
    often = F.col("_n") > REPEATS
    blocks = (counted.where(often).withColumn("_from", F.explode(F.sequence(F.lit(1).cast("long"), "_n", F.lit(REPEATS).cast("long"))))
              .repartition(*df.columns, "_from").withColumn("_n", F.least("_n", F.col("_from") + REPEATS - 1)))
    content = F.md5(F.to_json(F.struct(*df.columns)))
    return (counted.where(~often).unionByName(blocks).withColumn("_at", F.explode(F.sequence("_from", "_n")))
            .select(*df.columns, F.concat_ws(":", content, "_at").alias("_rid")))


def _rows_have_places(table: DataFrame) -> bool:
    """Whether the rows lie in files that tell their position; those of views do not."""
    try:
        return bool(table.select("_metadata.file_path", "_metadata.row_index").columns)
    except AnalysisException:
        return False


def read_table(
    spark: SparkSession, source_dir: str, name: str, *, with_row_id: bool = False
) -> DataFrame:
    """Read raw table ``name`` under ``source_dir`` with its declared schema.

    ``source_dir`` is a folder, or ``catalog:`` and the name of a database.
    The database may hold tables or views.  A folder's table may be one file or a
    folder of files at any depth.  With ``with_row_id`` the frame gains ``_rid``: see
    :func:`row_id`, and :func:`with_content_ids` for views.
    """
    if source_dir.startswith(CATALOG_PREFIX):
        table = spark.table(f"{source_dir.removeprefix(CATALOG_PREFIX)}.{name}")
        columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_SCHEMAS[name].fields]
        if with_row_id and not _rows_have_places(table):
            return with_content_ids(table.select(*columns))
        return table.select(*columns, *[row_id().alias("_rid")] * with_row_id)
    df = spark.read.schema(RAW_SCHEMAS[name]).option("recursiveFileLookup", True).parquet(table_path(source_dir, name))
    if with_row_id:
        df = df.select("*", row_id().alias("_rid"))
    return df


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_stream(
    spark: SparkSession, source_dir: str, name: str, *, max_files_per_trigger: int = 1
) -> DataFrame:
    """Read raw table ``name`` as a file stream, in file order.

    A table stored as a folder of parts is streamed part by part; a table
    stored as one file is picked out of its folder with a glob filter.
    """
    path = table_path(source_dir, name)
    reader = (
        spark.readStream.schema(RAW_SCHEMAS[name])
        .option("maxFilesPerTrigger", max_files_per_trigger)
    )
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)


def shared_root(spark: SparkSession) -> str:
    """The folder all executors share, as named by ``spark.checkpoint.dir``.

    Jobs write their tables and cut lineage there; a machine-local temporary
    folder would be lost with its executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/linkgraph/{job}-{uuid.uuid4().hex[:12]}"
