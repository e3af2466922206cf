"""Reports over raw tables and merged persons: dossiers, pairs, overlaps, headcounts, checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkgraph.functions import drop_header_rows, fill_blank, not_blank, person_key
from linkgraph.operators.intervals import overlap_counts
from linkgraph.plans.graph import person_rows
from linkgraph.plans.jobs import workspace
from linkgraph.plans.persons import REASON_BY_ATTRIBUTES, REASON_BY_ID
from linkgraph.plans.staging import lookups
from linkgraph.sources import RAW_SCHEMAS, read_table


def _persons(spark, src):
    return person_rows(workspace(spark, src))


def _notices(spark, src) -> DataFrame:
    """One row per fine notice (header lines dropped; rows sharing a notice number are copies)."""
    fines = drop_header_rows(read_table(spark, src, "fines"), "cd_org_aut", "CD_ORG_AUT")
    return fines.groupBy("autoinfra").agg(
        F.min(F.struct("pl_vei_inf", "pto_inf_tab", "ident2")).alias("f")).select("autoinfra", "f.*")


def _zero(df: DataFrame, cols) -> DataFrame:
    return df.fillna(0, subset=list(cols))


def fill_blank_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merged persons with the civil name used where the tax name is exactly empty."""
    p = _persons(spark, source_dir)
    return p.select("uuid", "num_cpf", fill_blank(F.col("nome"), F.col("nome_rg")).alias("nome"), "nome_rg")


def vehicle_owning_persons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merged persons owning at least one registered vehicle, with their vehicle count."""
    vehicles = drop_header_rows(read_table(spark, source_dir, "vehicles"), "placa", "PLACA")
    owned = vehicles.groupBy(person_key(F.col("cpfcgc")).alias("num_cpf")).agg(F.count(F.lit(1)).alias("vehicles"))
    p = _persons(spark, source_dir).where(F.col("num_cpf").isNotNull())
    return p.join(owned, "num_cpf").select("uuid", "num_cpf", "vehicles")


def match_reason_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merged rows by how they matched, with distinct tax IDs and cards."""
    p = _persons(spark, source_dir)
    category = (F.when(F.col("motivo_juncao").isNotNull(), F.col("motivo_juncao"))
                .when(F.col("num_cpf").isNotNull(), F.lit("tax_only")).otherwise(F.lit("civil_only")))
    got = p.groupBy(category.alias("category")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("num_cpf").alias("tax_ids"),
        F.countDistinct("num_rg").alias("cards"))
    cats = spark.createDataFrame([(c,) for c in (REASON_BY_ID, REASON_BY_ATTRIBUTES, "tax_only", "civil_only")],
                                 "category string")
    return _zero(cats.join(got, "category", "left"), ["rows", "tax_ids", "cards"])


def shared_tax_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tax IDs carried by two or more merged rows."""
    p = _persons(spark, source_dir).where(F.col("num_cpf").isNotNull())
    return (p.groupBy("num_cpf")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("num_rg").alias("cards"),
                 F.array_sort(F.collect_set("motivo_juncao")).alias("reasons"))
            .where(F.col("rows") >= 2))


def person_dossier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per taxpayer: companies, partnerships, jobs, vehicles, fines, cases, watchlist status."""
    def r(name):
        return read_table(spark, source_dir, name)
    tax = r("tax_registry").select("num_cpf")
    one = F.count(F.lit(1))
    responsible = r("companies").groupBy(F.col("num_cpf_responsavel").alias("num_cpf")).agg(one.alias("responsible"))
    partnerships = r("partners").groupBy(F.col("cpf_socio").alias("num_cpf")).agg(one.alias("partnerships"))
    jobs = r("employments").groupBy(F.col("cpf").alias("num_cpf")).agg(
        one.alias("jobs"), F.count_if(F.col("dt_fim").isNull()).alias("open_jobs"))
    vehicles = (drop_header_rows(r("vehicles"), "placa", "PLACA")
                .groupBy(person_key(F.col("cpfcgc")).alias("num_cpf")).agg(one.alias("vehicles")))
    fines = (_notices(spark, source_dir).groupBy(person_key(F.col("ident2")).alias("num_cpf"))
             .agg(F.countDistinct("autoinfra").alias("fines")))
    people = r("party_people").select("pess_dk", "pesf_cpf").where(F.col("pesf_cpf").isNotNull())
    parties = r("case_parties").select("pers_pess_dk", "pers_docu_dk")
    cases = (parties.join(people, parties["pers_pess_dk"] == people["pess_dk"])
             .groupBy(F.col("pesf_cpf").alias("num_cpf")).agg(F.countDistinct("pers_docu_dk").alias("cases")))
    listed = r("watchlist").select(F.col("cpf").alias("num_cpf")).distinct().withColumn("_w", F.lit(True))
    out = tax
    for part in (responsible, partnerships, jobs, vehicles, fines, cases, listed):
        out = out.join(part, "num_cpf", "left")
    counts = ["responsible", "partnerships", "jobs", "open_jobs", "vehicles", "fines", "cases"]
    return _zero(out, counts).select("num_cpf", *counts, F.col("_w").isNotNull().alias("watchlisted"))


def company_dossier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per company: partners, workforce, vehicles and fines."""
    def r(name):
        return read_table(spark, source_dir, name)
    companies = r("companies").select("num_cnpj")
    partners = r("partners")
    keys = (partners.select("cnpj", F.col("cpf_socio").alias("k"), "dt_fim")
            .unionByName(partners.select("cnpj", F.col("cnpj_socio").alias("k"), "dt_fim"))
            .where(not_blank(F.col("k"))))
    p = keys.groupBy(F.col("cnpj").alias("num_cnpj")).agg(
        F.countDistinct("k").alias("partners"),
        F.countDistinct(F.when(F.col("dt_fim").isNull(), F.col("k"))).alias("open_partners"))
    jobs = r("employments").groupBy(F.col("cnpj").alias("num_cnpj")).agg(
        F.count(F.lit(1)).alias("jobs"),
        F.countDistinct(F.when(F.col("dt_fim").isNull(), F.col("cpf"))).alias("active_workers"))
    vehicles = r("vehicles").groupBy(F.col("cpfcgc").alias("num_cnpj")).agg(F.count(F.lit(1)).alias("vehicles"))
    fines = _notices(spark, source_dir).groupBy(F.col("ident2").alias("num_cnpj")).agg(
        F.countDistinct("autoinfra").alias("fines"))
    out = companies
    for part in (p, jobs, vehicles, fines):
        out = out.join(part, "num_cnpj", "left")
    cols = ["partners", "open_partners", "jobs", "active_workers", "vehicles", "fines"]
    return _zero(out, cols).select("num_cnpj", *cols)


def co_partner_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unordered pairs of person partners with the number of companies they share."""
    stakes = (read_table(spark, source_dir, "partners")
              .where(not_blank(F.col("cpf_socio")) & F.col("cnpj").isNotNull())
              .select("cnpj", "cpf_socio").distinct())
    a = stakes.select("cnpj", F.col("cpf_socio").alias("cpf_a"))
    b = stakes.select("cnpj", F.col("cpf_socio").alias("cpf_b"))
    return (a.join(b, "cnpj").where(F.col("cpf_a") < F.col("cpf_b"))
            .groupBy("cpf_a", "cpf_b").agg(F.count(F.lit(1)).alias("shared")))


def fines_per_owner(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fines and offence points per vehicle owner, over all the owner's vehicles."""
    vehicles = (drop_header_rows(read_table(spark, source_dir, "vehicles"), "placa", "PLACA")
                .where(not_blank(F.col("cpfcgc"))).select(F.col("cpfcgc").alias("owner_key"), "placa"))
    counts = vehicles.groupBy("owner_key").agg(F.count(F.lit(1)).alias("vehicles"))
    notices = _notices(spark, source_dir).select(
        "autoinfra", F.col("pl_vei_inf").alias("placa"),
        F.coalesce(F.expr("try_cast(pto_inf_tab AS BIGINT)"), F.lit(0)).alias("points"))
    fined = (vehicles.select("owner_key", "placa").distinct().join(notices, "placa")
             .select("owner_key", "autoinfra", "points").distinct()
             .groupBy("owner_key").agg(F.count(F.lit(1)).alias("fines"), F.sum("points").alias("points")))
    return _zero(counts.join(fined, "owner_key", "left"), ["fines", "points"]).select(
        "owner_key", "vehicles", "fines", F.col("points").cast("long"))


def office_case_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cases and parties per responsible office and year."""
    offices = lookups(spark, source_dir, "office").select(F.col("code").alias("cd_orgao"),
                                                          F.col("descricao").alias("nm_orgao"))
    cases = read_table(spark, source_dir, "legal_cases").select(
        "docu_dk", "docu_ano", F.col("docu_orgi_orga_dk_responsavel").alias("cd_orgao"))
    parties = read_table(spark, source_dir, "case_parties").groupBy(F.col("pers_docu_dk").alias("docu_dk")).agg(
        F.count(F.lit(1)).alias("n"))
    return (cases.join(offices, "cd_orgao").join(parties, "docu_dk", "left")
            .groupBy("cd_orgao", "nm_orgao", "docu_ano")
            .agg(F.count(F.lit(1)).alias("cases"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("parties"))
            .select("cd_orgao", "nm_orgao", "docu_ano", "cases", "parties"))


def overlapping_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons holding overlapping jobs at different companies."""
    jobs = (read_table(spark, source_dir, "employments")
            .where(F.col("cpf").isNotNull() & F.col("dt_inicio").isNotNull())
            .select("cpf", "cnpj", "dt_inicio", "dt_fim").distinct())
    company = ["cpf", "cnpj"]
    every = overlap_counts(jobs, ["cpf"], "dt_inicio", "dt_fim", company).withColumnRenamed("overlaps", "all")
    same = overlap_counts(jobs, company, "dt_inicio", "dt_fim", company).withColumnRenamed("overlaps", "same")
    per = every.join(same, company).withColumn("other", F.col("all") - F.col("same")).where("other > 0")
    return per.groupBy("cpf").agg((F.sum("other") / 2).cast("long").alias("pairs"), F.count(F.lit(1)).alias("companies"))


def employer_headcount(spark: SparkSession, source_dir: str, first_year: int = 1990,
                       last_year: int = 2024) -> DataFrame:
    """Distinct workers with an active job at 00:00 on 31 December, per company and year."""
    jobs = (read_table(spark, source_dir, "employments")
            .where(F.col("cpf").isNotNull() & F.col("dt_inicio").isNotNull()))
    def year_end(y):
        return F.make_timestamp_ntz(y, F.lit(12), F.lit(31), F.lit(0), F.lit(0), F.lit(0))
    ys, ye = F.year("dt_inicio"), F.year("dt_fim")
    first = F.when(F.col("dt_inicio") <= year_end(ys), ys).otherwise(ys + 1)
    last = F.when(F.col("dt_fim").isNull(), F.lit(last_year)).when(
        F.col("dt_fim") >= year_end(ye), ye).otherwise(ye - 1)
    lo, hi = F.greatest(first, F.lit(first_year)), F.least(last, F.lit(last_year))
    active = jobs.select("cnpj", "cpf", lo.alias("lo"), hi.alias("hi")).where(F.col("lo") <= F.col("hi"))
    # The years of a worker at a company are the bits of a few numbers: a job moves as one row, however long it lasted.
    starts = range(first_year, last_year + 1, 32)
    def bits(start):
        a, b = F.greatest("lo", F.lit(start)) - start, F.least("hi", F.lit(min(start + 31, last_year))) - start
        span = F.call_function("shiftleft", F.lit(2).cast("long"), b) - F.call_function("shiftleft", F.lit(1).cast("long"), a)
        return F.bit_or(F.when(a <= b, span).otherwise(F.lit(0).cast("long"))).alias(f"from_{start}")
    def years(start):
        return F.filter(F.sequence(F.lit(start), F.lit(min(start + 31, last_year))), lambda y: F.getbit(f"from_{start}", y - start) == 1)
    workers = active.groupBy("cnpj", "cpf").agg(*[bits(start) for start in starts])
    counts = (workers.select("cnpj", F.explode(F.concat(*[years(start) for start in starts])).alias("year"))
              .groupBy("cnpj", "year").agg(F.count(F.lit(1)).alias("workers")))
    names = read_table(spark, source_dir, "companies").select(F.col("num_cnpj").alias("cnpj"), "nome")
    return counts.join(names, "cnpj", "left").select("cnpj", F.col("year").cast("int"), "nome", "workers")


# ------------------------------------------------------------------ validation

TAX_ID_COLUMNS = (("tax_registry", "num_cpf"), ("watchlist", "cpf"), ("employments", "cpf"),
                  ("partners", "cpf_socio"), ("companies", "num_cpf_responsavel"))
COMPANY_ID_COLUMNS = (("companies", "num_cnpj"), ("partners", "cnpj"), ("partners", "cnpj_socio"),
                      ("employments", "cnpj"))
#: The vessel registry is loaded, and checked, apart from these.
VALIDATED_TABLES = tuple(t for t in RAW_SCHEMAS if t != "vessels")
HEADER_LINES = (("vehicles", "placa", "PLACA"), ("fines", "cd_org_aut", "CD_ORG_AUT"))


def _malformed(column: str, digits: int):
    c = F.col(column)
    return not_blank(c) & ~c.rlike(rf"^[0-9]{{{digits}}}\z")


def validation_failures(spark: SparkSession, source_dir: str) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Failing rows ``(table_name, check, row)`` as JSON text, and every (table, check) checked."""
    def r(name):
        return read_table(spark, source_dir, name)
    checks: list[tuple[str, str]] = []
    parts = []

    def add(table: str, check: str, rows: DataFrame) -> None:
        checks.append((table, check))
        parts.append(rows.select(F.lit(table).alias("table_name"), F.lit(check).alias("check"),
                                 F.to_json(F.struct(*[F.col(c) for c in rows.columns])).alias("row")))

    for table, column, token in HEADER_LINES:
        add(table, "header_line", r(table).where(F.col(column) == token))
    by_table: dict[str, list[str]] = {}
    for table, column in TAX_ID_COLUMNS:
        by_table.setdefault(table, []).append(column)
    for table, cols in by_table.items():
        add(table, "bad_tax_id", r(table).where(reduce(lambda a, b: a | b, [_malformed(c, 11) for c in cols])))
    by_table = {}
    for table, column in COMPANY_ID_COLUMNS:
        by_table.setdefault(table, []).append(column)
    for table, cols in by_table.items():
        add(table, "bad_company_id", r(table).where(reduce(lambda a, b: a | b, [_malformed(c, 14) for c in cols])))
    classes = lookups(spark, source_dir, "class").select(F.col("code").alias("_c"), F.lit(1).alias("_class"))
    offices = lookups(spark, source_dir, "office").select(F.col("code").alias("_o"), F.lit(1).alias("_office"))
    roles = lookups(spark, source_dir, "role").select(F.col("code").alias("_r"), F.lit(1).alias("_role"))
    cases = r("legal_cases")
    unknown_cases = (cases.join(classes, cases["docu_cldc_dk"] == classes["_c"], "left")
                     .join(offices, cases["docu_orgi_orga_dk_responsavel"] == offices["_o"], "left")
                     .where((F.col("docu_cldc_dk").isNotNull() & F.col("_class").isNull()) |
                            (F.col("docu_orgi_orga_dk_responsavel").isNotNull() & F.col("_office").isNull()))
                     .select(*cases.columns))
    add("legal_cases", "unknown_code", unknown_cases)
    parties = r("case_parties")
    add("case_parties", "unknown_code",
        parties.join(roles, parties["pers_tppe_dk"] == roles["_r"], "left_anti"))
    docs = cases.select(F.col("docu_dk").alias("_d"))
    add("case_parties", "dangling_case", parties.join(docs, parties["pers_docu_dk"] == docs["_d"], "left_anti"))
    return reduce(DataFrame.unionByName, parts), checks


def validate_raw_registries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of repeated rows, header lines, malformed keys, unknown codes and dangling cases.

    Failing rows (all checks except repeats) are written to a quarantine
    table; the raw tables are not touched.
    """
    ws = workspace(spark, source_dir)
    failures, checks = validation_failures(spark, source_dir)
    failures.write.mode("overwrite").parquet(ws.path("quarantine"))
    quarantined = spark.read.parquet(ws.path("quarantine")).groupBy("table_name", "check").agg(
        F.count(F.lit(1)).alias("violations"))
    dup_parts = []
    for table in VALIDATED_TABLES:
        df = read_table(spark, source_dir, table)
        # Rows minus distinct rows, from one grouping over every column.
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        dup_parts.append(copies.agg((F.coalesce(F.sum("n"), F.lit(0)) - F.count(F.lit(1))).alias("violations"))
                         .select(F.lit(table).alias("table_name"), F.lit("duplicate_rows").alias("check"),
                                 F.col("violations").cast("long")))
    wanted = spark.createDataFrame(checks, "table_name string, check string")
    counted = wanted.join(quarantined, ["table_name", "check"], "left").select(
        "table_name", "check", F.coalesce("violations", F.lit(0)).cast("long").alias("violations"))
    return reduce(DataFrame.unionByName, dup_parts).unionByName(counted)


# ------------------------------------------------------------ interests in office

def office_holder_interests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Companies in which watchlisted persons had a stake or a job during a term in office.

    One row per person, company and tie (``partner`` or ``job``) with the first and
    the last instant that an interest shares with a term; ``shared_to`` is NULL if
    both are still open.  Periods include both ends.
    """
    def periods(table, key, start, end, *more):
        df = read_table(spark, source_dir, table).select(F.col(key).alias("cpf"), *more, F.col(start).alias("a"), F.col(end).alias("b"))
        return df.where(F.col("cpf").isNotNull() & F.col("a").isNotNull() & (F.col("b").isNull() | (F.col("b") >= F.col("a")))).distinct()

    terms = periods("watchlist", "cpf", "dt_inicio_exercicio", "dt_fim_exercicio").select(
        "cpf", F.col("a").alias("term_a"), F.col("b").alias("term_b"))
    interests = (periods("partners", "cpf_socio", "dt_inicio", "dt_fim", "cnpj", F.lit("partner").alias("tie"))
                 .unionByName(periods("employments", "cpf", "dt_inicio", "dt_fim", "cnpj", F.lit("job").alias("tie")))
                 .where(F.col("cnpj").isNotNull()))
    start, end = F.greatest("a", "term_a"), F.least("b", "term_b")  # least() skips an open end
    return (interests.join(terms, "cpf").where(end.isNull() | (start <= end))
            .groupBy("cpf", "cnpj", "tie").agg(
                F.min(start).alias("shared_from"),
                F.when(F.count_if(end.isNull()) == 0, F.max(end)).alias("shared_to")))
