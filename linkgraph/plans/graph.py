"""The property graph: vertex projections and edge rules over staged tables.

Vertex tables carry ``uuid`` and ``label`` plus their properties; edge tables
carry ``id``, ``src``, ``dst`` and ``label`` plus properties.  All vertex types
share one ID space.  Edge IDs are deterministic: they hash the rule, the
endpoints and the source-row keys of the joined rows, so parallel edges keep
distinct IDs and a rerun gives the same IDs.  Employment edges are the
exception: their ID is the job row's own content ID.

Every join is an inner equi-join on one key; lookups of bounded size are
broadcast after a size check, everything else is left to adaptive execution,
which splits skewed partitions (such as the state payroll employer's jobs).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.functions import content_id, edge_id, not_blank, packed_id, person_key, plausible_birth, unpacked_id
from linkgraph.operators.kinship import candidate_parents
from linkgraph.operators.resolve import MatchRule, link_records
from linkgraph.plans.persons import CORE_COLUMNS, PERSON_COLUMNS, latest_cards, merge_persons
from linkgraph.plans.staging import STAGED, staged
from linkgraph.plans.workspace import Workspace
from linkgraph.sources import new_run_dir, read_table
from linkgraph.sources.scratch import ScratchTables
from linkgraph.sources.tables import CATALOG_PREFIX

ROOT_INSTITUTION_KEY = "00000020000163"

VERTEX_TABLES = ("pessoa_fisica", "empresa", "veiculo", "multa", "documento", "orgao", "personagem")
EDGE_TABLES = (
    "socio_responsavel", "socio", "pessoa_multa", "veiculo_multa", "pessoa_veiculo",
    "empresa_veiculo", "empresa_multa", "pessoa_personagem", "personagem_documento",
    "documento_orgao", "orgao_raiz", "pessoa_mae", "pessoa_pai", "vinculo_trabalhista",
)

PERSON_VERTEX_COLUMNS = ("uuid", "num_cpf", "data_nascimento", "nome", "nome_mae", "ind_sexo",
                         "sigla_uf", "num_rg", "nome_rg", "nome_pai", "sensivel")

# Identity rules linking merged persons to the natural persons of case parties.
CASE_LINK_RULES = (
    MatchRule("tax_id", ("num_cpf",), ("pesf_cpf",)),
    MatchRule("card", ("num_rg",), ("pesf_nr_rg",)),
    MatchRule("name_mother", ("nome", "nome_mae"), ("pesf_nm_pessoa_fisica", "pesf_nm_mae")),
    MatchRule("name_card_mother", ("nome", "nome_mae_rg"), ("pesf_nm_pessoa_fisica", "pesf_nm_mae")),
    MatchRule("name_birth", ("nome", "data_nascimento"), ("pesf_nm_pessoa_fisica", "pesf_dt_nasc")),
    MatchRule("card_name_mother", ("nome_rg", "nome_mae"), ("pesf_nm_pessoa_fisica", "pesf_nm_mae")),
    MatchRule("card_names_any_case", ("nome_rg", "nome_mae_rg"), ("pesf_nm_pessoa_fisica", "pesf_nm_mae"),
              lower=True),
    MatchRule("card_name_birth", ("nome_rg", "data_nascimento"), ("pesf_nm_pessoa_fisica", "pesf_dt_nasc")),
)


# --------------------------------------------------------------------------- vertices

def person_vertices(persons: DataFrame) -> DataFrame:
    return persons.select(*PERSON_VERTEX_COLUMNS, F.lit("Pessoa").alias("label"), "_rid")


def company_vertices(companies: DataFrame) -> DataFrame:
    return companies.select(
        "uuid", "nome_fantasia", "num_cnpj", "num_cpf_responsavel", "data_abertura_estabelecimento",
        "ind_matriz_filial", "nome_municipio", "sigla_uf", F.lit("Empresa").alias("label"), "_rid")


def vehicle_vertices(vehicles: DataFrame) -> DataFrame:
    return vehicles.select(
        "uuid", "fabric", "modelo", "chassi", "descricao_cor", "cpfcgc", "marca_modelo", "placa",
        "renavam", "proprietario", F.lit("Veiculo").alias("label"), "_rid")


def fine_vertices(fines: DataFrame) -> DataFrame:
    return fines.select(
        "uuid", "autoinfra", F.col("dt_inf").alias("datainfra"), F.col("ds_inf_tab").alias("descinfra"),
        F.col("ident2").alias("cpfcnpj"), F.col("nm_con_inf").alias("proprietario"),
        F.col("pl_vei_inf").alias("placa"), F.lit("Multa").alias("label"), "_rid")


def case_vertices(cases: DataFrame) -> DataFrame:
    return cases.select(
        "uuid", F.col("docu_orgi_orga_dk_responsavel").alias("cdorgao"), "cldc_ds_hierarquia",
        "docu_dk", F.col("docu_dt_cadastro").alias("dt_cadastro"),
        F.col("docu_nr_externo").alias("nr_externo"), F.col("docu_nr_mp").alias("nr_mp"),
        F.lit("Documento").alias("label"), "_rid")


def office_vertices(offices: DataFrame) -> DataFrame:
    return offices.select(
        "uuid", "cd_orgao", "nm_orgao", "nm_regiao", "nm_comarca", "nm_foro", "nm_tporgao",
        F.lit("Orgao").alias("label"), "_rid")


def party_vertices(parties: DataFrame) -> DataFrame:
    return parties.select(
        "uuid", "pers_dk", "pers_docu_dk", "pers_dt_inicio", "pers_dt_fim", "tppe_descricao",
        "cpfcnpj", "pess_nm_pessoa", F.lit("Personagem").alias("label"), "_rid")


# --------------------------------------------------------------------------- edges

def _edge(joined: DataFrame, label: str, src: str, dst: str, rids: list[str],
          props: dict | None = None, edge_id_col=None) -> DataFrame:
    eid = edge_id_col if edge_id_col is not None else edge_id(
        label, F.col(src), F.col(dst), *[F.col(r) for r in rids])
    cols = [eid.alias("id"), F.col(src).alias("src"), F.col(dst).alias("dst"), F.lit(label).alias("label")]
    cols += [c.alias(n) for n, c in (props or {}).items()]
    return joined.select(*cols)


def _unpacked(df: DataFrame, *ids: str) -> DataFrame:
    return df.withColumns({c: unpacked_id(F.col(c)) for c in ids})


def _side(df: DataFrame, prefix: str, cols: list[str]) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}{c}") for c in cols])


def key_edges(left: DataFrame, right: DataFrame, left_key, right_key, label: str,
              left_id: str = "uuid", right_id: str = "uuid") -> DataFrame:
    """Edges from every ``left`` row to every ``right`` row sharing a key.

    ``left_key``/``right_key`` are column names or expressions over each side.
    """
    lk = F.col(left_key) if isinstance(left_key, str) else left_key
    rk = F.col(right_key) if isinstance(right_key, str) else right_key
    a = left.select(lk.alias("_k"), packed_id(F.col(left_id)).alias("_a"), F.col("_rid").alias("_ra"))
    b = right.select(rk.alias("_k"), packed_id(F.col(right_id)).alias("_b"), F.col("_rid").alias("_rb"))
    return _edge(_unpacked(a.join(b, "_k"), "_a", "_b"), label, "_a", "_b", ["_ra", "_rb"])


def partner_edges(persons: DataFrame, companies: DataFrame, partners: DataFrame) -> dict[str, DataFrame]:
    """Responsible-person edges and partnership edges (person and company partners)."""
    responsible = key_edges(persons, companies, "num_cpf", "num_cpf_responsavel", "SOCIO_RESPONSAVEL")
    p = _side(persons, "p_", ["num_cpf", "uuid", "_rid"])
    owned = _side(companies, "o_", ["num_cnpj", "uuid", "_rid"])
    owner = _side(companies, "c_", ["num_cnpj", "uuid", "_rid"])
    props = {"dt_inicio": F.col("dt_inicio"), "dt_fim": F.col("dt_fim"), "tipo_socio": F.col("tipo_socio")}
    stakes = partners.select("cnpj", "cpf_socio", "cnpj_socio", "dt_inicio", "dt_fim", "tipo_socio",
                             F.col("_rid").alias("s_rid"))
    with_owned = stakes.join(owned, stakes["cnpj"] == owned["o_num_cnpj"])
    by_person = _edge(with_owned.join(p, F.col("cpf_socio") == F.col("p_num_cpf")),
                      "SOCIO", "p_uuid", "o_uuid", ["s_rid", "p__rid", "o__rid"], props)
    by_company = _edge(with_owned.join(owner, F.col("cnpj_socio") == F.col("c_num_cnpj")),
                       "SOCIO", "c_uuid", "o_uuid", ["s_rid", "c__rid", "o__rid"], props)
    return {"socio_responsavel": responsible, "socio": by_person.unionByName(by_company),
            "socio_person": by_person, "socio_company": by_company}


def vehicle_fine_edges(persons: DataFrame, companies: DataFrame, vehicles: DataFrame,
                       fines: DataFrame) -> dict[str, DataFrame]:
    """Offence and ownership edges among persons, companies, vehicles and fines."""
    people = persons.where(F.col("num_cpf").isNotNull())
    return {
        "pessoa_multa": key_edges(people, fines, "num_cpf", person_key(F.col("ident2")), "AUTUADO"),
        "veiculo_multa": key_edges(vehicles.where(F.col("cpfcgc").isNotNull()), fines, "placa",
                                   "pl_vei_inf", "AUTUADO"),
        "pessoa_veiculo": key_edges(people, vehicles, "num_cpf", person_key(F.col("cpfcgc")),
                                    "PROPRIETARIO"),
        "empresa_veiculo": key_edges(companies, vehicles, "num_cnpj", "cpfcgc", "PROPRIETARIO"),
        "empresa_multa": key_edges(companies, fines, "num_cnpj", "ident2", "AUTUADO"),
    }


def case_person_links(persons: DataFrame, party_people: DataFrame) -> DataFrame:
    """Distinct (person ``uuid``, ``pesf_pess_dk``) pairs meeting any identity rule."""
    natural = party_people.where(F.col("pesf_pess_dk").isNotNull())
    packed = persons.withColumn("uuid", packed_id(F.col("uuid")))
    return _unpacked(link_records(packed, natural, CASE_LINK_RULES, "uuid", "pesf_pess_dk"), "uuid")


def anchor_edges(sources: DataFrame, anchor: DataFrame, label: str) -> DataFrame:
    """Edges from every ``sources`` row to the single ``anchor`` vertex.

    The anchor is found by a unique key, so it is one row or none; its ID is
    read as a scalar (never more than one row reaches the driver) and becomes
    a literal endpoint, which keeps the plan free of cross joins.  No anchor
    gives no edges; several give the smallest ID.
    """
    first = anchor.select("uuid", "_rid").orderBy("uuid").limit(1).collect()
    if not first:
        return _edge(sources.limit(0).withColumn("_b", F.lit(None).cast("string")).withColumn(
            "_rb", F.lit(None).cast("string")), label, "uuid", "_b", ["_rid", "_rb"])
    root = sources.withColumn("_b", F.lit(first[0]["uuid"])).withColumn("_rb", F.lit(first[0]["_rid"]))
    return _edge(root, label, "uuid", "_b", ["_rid", "_rb"])


def case_edges(links: DataFrame, parties: DataFrame, cases: DataFrame, offices: DataFrame,
               companies: DataFrame, root_key: str = ROOT_INSTITUTION_KEY) -> dict[str, DataFrame]:
    """Person-party, party-case, case-office and office-root edges."""
    lk = links.select(F.col("uuid").alias("_a"), F.col("pesf_pess_dk").alias("_k"),
                      F.concat(F.lit("link:"), F.col("pesf_pess_dk").cast("string")).alias("_ra"))
    pv = parties.select(F.col("pers_pess_dk").alias("_k"), F.col("uuid").alias("_b"), F.col("_rid").alias("_rb"))
    person_party = _edge(lk.join(pv, "_k"), "PERSONAGEM", "_a", "_b", ["_ra", "_rb"])
    party_case = key_edges(parties, cases, "pers_docu_dk", "docu_dk", "PERSONAGEM")
    case_office = key_edges(cases, offices, "docu_orgi_orga_dk_responsavel", "cd_orgao", "ORGAO_RESPONSAVEL")
    office_root = anchor_edges(offices, companies.where(F.col("num_cnpj") == F.lit(root_key)), "PARTE_DE")
    return {"pessoa_personagem": person_party, "personagem_documento": party_case,
            "documento_orgao": case_office, "orgao_raiz": office_root}


def kinship_edges(persons: DataFrame, parent_name: str, parent_sex: str, kinship: str,
                  min_years: int = 13, max_years: int = 50, limit: int = 5) -> DataFrame:
    """``FILHO`` edges from children to candidate parents (see :mod:`linkgraph.operators.kinship`)."""
    born_ok = plausible_birth(F.col("data_nascimento"))
    children = persons.where(born_ok & not_blank(F.col(parent_name))).select(
        F.col(parent_name).alias("name"), F.col("data_nascimento").alias("born"),
        packed_id(F.col("uuid")).alias("child_id"), F.col("_rid").alias("child_rid"))
    parents = persons.where(born_ok & not_blank(F.col("nome")) & (F.col("ind_sexo") == parent_sex)).select(
        F.col("nome").alias("name"), F.col("data_nascimento").alias("born"),
        packed_id(F.col("uuid")).alias("parent_id"), F.col("_rid").alias("parent_rid"))
    pairs = _unpacked(candidate_parents(children, parents, min_years=min_years, max_years=max_years, limit=limit),
                      "child_id", "parent_id")
    return pairs.select(
        edge_id("FILHO", F.col("child_id"), F.col("parent_id"), F.col("child_rid"), F.col("parent_rid"),
                F.lit(kinship)).alias("id"),
        F.col("child_id").alias("src"), F.col("parent_id").alias("dst"), F.lit("FILHO").alias("label"),
        F.lit(kinship).alias("parentesco"))


def mother_edges(persons: DataFrame, **kw) -> DataFrame:
    return kinship_edges(persons, "nome_mae", "F", "MAE", **kw)


def father_edges(persons: DataFrame, **kw) -> DataFrame:
    return kinship_edges(persons, "nome_pai", "M", "PAI", **kw)


def employment_edges(persons: DataFrame, companies: DataFrame, jobs: DataFrame) -> DataFrame:
    """``TRABALHA`` edges; the edge ID is the job row's content ID."""
    p = _side(persons, "p_", ["num_cpf", "uuid"])
    c = _side(companies, "c_", ["num_cnpj", "uuid"])
    joined = jobs.join(c, jobs["cnpj"] == c["c_num_cnpj"]).join(p, F.col("cpf") == F.col("p_num_cpf"))
    return joined.select(
        content_id(joined, STAGED["employments"].id_columns).alias("id"), F.col("p_uuid").alias("src"), F.col("c_uuid").alias("dst"),
        F.lit("TRABALHA").alias("label"), "dt_inicio", "dt_fim", "vinc_ativo")


# --------------------------------------------------------------------------- workspace

def _staged_builder(name: str) -> Callable[[Workspace], DataFrame]:
    return lambda ws: staged(ws.spark, ws.source_dir, name)


def staged_rows(ws: Workspace, name: str) -> DataFrame:
    """Staged rows: the written table if there is one, else straight from the source files.

    Serves readers of few columns.  Views are staged first, since giving their rows keys takes a shuffle.
    """
    if ws.source_dir.startswith(CATALOG_PREFIX) or ws.done(f"staged_{name}"):
        return ws.table(f"staged_{name}")
    return staged(ws.spark, ws.source_dir, name)


def person_rows(ws: Workspace) -> DataFrame:
    """Merged persons with at least the core columns: the whole table if it is written, else one of these columns alone."""
    return ws.table("pessoa_fisica_base" if ws.done("pessoa_fisica_base") else "pessoa_fisica_core")


def _latest_cards(ws: Workspace) -> DataFrame:
    return latest_cards(staged_rows(ws, "civil_registry").where(F.col("nu_rg").isNotNull()).drop("uuid"))


def _merged(columns: Sequence[str]) -> Callable[[Workspace], DataFrame]:
    def build(ws: Workspace) -> DataFrame:
        watchlist = read_table(ws.spark, ws.source_dir, "watchlist")
        return merge_persons(staged_rows(ws, "tax_registry").drop("uuid"), ws.table("latest_cards"), watchlist,
                             materialize=ScratchTables(ws.spark, "person-pairs").save, columns=columns)
    return build


def _edge_group(group: str, key: str) -> Callable[[Workspace], DataFrame]:
    return lambda ws: ws.builders["_" + group](ws)[key]


def _partner_group(ws):
    return partner_edges(person_rows(ws), ws.table("empresa"), staged_rows(ws, "partners"))


def _vehicle_group(ws):
    fines = ws.table("multa").withColumnsRenamed({"cpfcnpj": "ident2", "placa": "pl_vei_inf"})
    return vehicle_fine_edges(person_rows(ws), ws.table("empresa"), ws.table("veiculo"), fines)


def _case_group(ws):
    links = ws.table("case_person_links")
    cases = ws.table("documento").withColumnRenamed("cdorgao", "docu_orgi_orga_dk_responsavel")
    return case_edges(links, ws.table("staged_case_parties"), cases, ws.table("orgao"),
                      ws.table("empresa"), ws.params.get("root_key", ROOT_INSTITUTION_KEY))


def graph_builders() -> dict[str, Callable[[Workspace], DataFrame]]:
    """Builders of every table of the pipeline, keyed by table name."""
    b: dict[str, Callable[[Workspace], DataFrame]] = {}
    for name in STAGED:
        b[f"staged_{name}"] = _staged_builder(name)
    b["latest_cards"] = _latest_cards
    b["pessoa_fisica_base"] = _merged(PERSON_COLUMNS)
    b["pessoa_fisica_core"] = _merged(CORE_COLUMNS)
    b["pessoa_fisica"] = lambda ws: person_vertices(person_rows(ws))
    b["empresa"] = lambda ws: company_vertices(staged_rows(ws, "companies"))
    b["veiculo"] = lambda ws: vehicle_vertices(staged_rows(ws, "vehicles"))
    b["multa"] = lambda ws: fine_vertices(staged_rows(ws, "fines"))
    b["documento"] = lambda ws: case_vertices(staged_rows(ws, "legal_cases"))
    b["orgao"] = lambda ws: office_vertices(ws.table("staged_offices"))
    b["personagem"] = lambda ws: party_vertices(ws.table("staged_case_parties"))
    b["case_person_links"] = lambda ws: case_person_links(
        person_rows(ws), read_table(ws.spark, ws.source_dir, "party_people"))
    b["_partners"] = _partner_group
    b["_vehicles"] = _vehicle_group
    b["_cases"] = _case_group
    for key in ("socio_responsavel", "socio"):
        b[key] = _edge_group("partners", key)
    for key in ("pessoa_multa", "veiculo_multa", "pessoa_veiculo", "empresa_veiculo", "empresa_multa"):
        b[key] = _edge_group("vehicles", key)
    for key in ("pessoa_personagem", "personagem_documento", "documento_orgao", "orgao_raiz"):
        b[key] = _edge_group("cases", key)
    b["pessoa_mae"] = lambda ws: mother_edges(person_rows(ws))
    b["pessoa_pai"] = lambda ws: father_edges(person_rows(ws))
    b["vinculo_trabalhista"] = lambda ws: employment_edges(
        person_rows(ws), ws.table("empresa"), staged_rows(ws, "employments"))
    return b


def new_workspace(spark: SparkSession, source_dir: str, job: str = "graph",
                  root: str | None = None, **params) -> Workspace:
    """A workspace over ``source_dir`` in a fresh folder (or ``root``)."""
    return Workspace(spark, source_dir, root or new_run_dir(spark, job), graph_builders(), params)


def vertex_frames(ws: Workspace) -> dict[str, DataFrame]:
    return {name: ws.table(name).drop("_rid") for name in VERTEX_TABLES}


def edge_frames(ws: Workspace) -> dict[str, DataFrame]:
    return {name: ws.table(name) for name in EDGE_TABLES}
