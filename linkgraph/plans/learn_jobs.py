"""Estimates and learned models: approximate aggregates, audit samples, fuzzy
candidates, sex imputation, party kind and unsupervised match weights.

Models are count tables built with partial aggregates and applied with joins,
so training and scoring scale with the data like any other aggregation.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkgraph.functions import not_blank, pad_key, plausible_birth
from linkgraph.operators.names import first_name, jaccard_candidates, name_grams, normal_name
from linkgraph.plans.jobs import workspace
from linkgraph.plans.persons import REASON_BY_ATTRIBUTES
from linkgraph.plans.workspace import Workspace
from linkgraph.sources import read_table


def approx_distinct_names(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-blank names per state."""
    tax = read_table(spark, source_dir, "tax_registry")
    return tax.groupBy("sigla_uf").agg(
        F.approx_count_distinct(F.when(not_blank(F.col("nome")), F.col("nome")), rsd).cast("double").alias(
            "approx_names"))


def approx_top_mother_names(spark: SparkSession, source_dir: str, support: float = 0.001) -> DataFrame:
    """Mother names occurring in at least ``support`` of the rows (the hot keys of kinship inference).

    Counting is a map-side combined aggregate, so each task ships one partial
    count per name it saw; names are reported when their count reaches three
    quarters of the support, which separates the required and the excluded
    frequencies with room on both sides.
    """
    rows = read_table(spark, source_dir, "tax_registry").where(not_blank(F.col("nome_mae")))
    counts = rows.groupBy("nome_mae").agg(F.count(F.lit(1)).alias("c"))
    n = rows.count()
    return counts.where(F.col("c") >= 0.75 * support * n).select(
        "nome_mae", F.col("c").cast("double").alias("approx_count"))


def approx_birth_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """Birth-date quartiles per state from a quantile sketch (values are actual birth dates)."""
    tax = read_table(spark, source_dir, "tax_registry").where(plausible_birth(F.col("data_nascimento")))
    q = tax.groupBy("sigla_uf").agg(
        F.percentile_approx("data_nascimento", [0.25, 0.5, 0.75], accuracy).alias("q"))
    return q.select("sigla_uf", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


def sample_match_audit(spark: SparkSession, source_dir: str, fraction: float = 0.05, seed: int = 17) -> DataFrame:
    """A reproducible Bernoulli sample of attribute-matched persons.

    Each row is kept when a hash of the seed and the row's source position
    falls below ``fraction``: independent of content and partitioning, and the
    same for the same seed.
    """
    p = workspace(spark, source_dir).table("pessoa_fisica_base").where(
        F.col("motivo_juncao") == REASON_BY_ATTRIBUTES)
    scale = 1 << 30
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("_rid")), F.lit(scale))
    return p.where(u < F.lit(int(fraction * scale))).select(
        "uuid", "num_cpf", "num_rg", "nome", "nome_rg", "data_nascimento")


def fuzzy_name_candidates(spark: SparkSession, source_dir: str, threshold: float = 0.8) -> DataFrame:
    """Tax-registry matches for case persons born the same day whose names are similar."""
    people = read_table(spark, source_dir, "party_people").where(
        F.col("pesf_pess_dk").isNotNull() & F.col("pesf_dt_nasc").isNotNull())
    left = (people.select(F.col("pess_dk").alias("lkey"), F.col("pesf_dt_nasc").alias("block"),
                          normal_name(F.col("pesf_nm_pessoa_fisica")).alias("nm"))
            .where(F.col("nm") != "").select("lkey", "block", name_grams(F.col("nm")).alias("grams")))
    tax = read_table(spark, source_dir, "tax_registry").where(F.col("data_nascimento").isNotNull())
    right = (tax.select(F.col("num_cpf").alias("rkey"), F.col("data_nascimento").alias("block"),
                        normal_name(F.col("nome")).alias("nm"))
             .where(F.col("nm") != "").select("rkey", "block", name_grams(F.col("nm")).alias("grams")))
    return jaccard_candidates(left, right, threshold).select(
        F.col("lkey").alias("pess_dk"), F.col("rkey").alias("num_cpf"), "similarity")


def sex_model(tax: DataFrame) -> tuple[DataFrame, DataFrame, float]:
    """Counts of F and M per first name and per two-letter name ending, and the share of F."""
    labelled = tax.where(F.col("ind_sexo").isin("M", "F") & not_blank(F.trim(F.col("nome")))).select(
        first_name(F.col("nome")).alias("first"), (F.col("ind_sexo") == "F").cast("int").alias("f"))
    by_name = labelled.groupBy("first").agg(F.sum("f").alias("nf"), F.count(F.lit(1)).alias("n"))
    by_end = labelled.groupBy(F.substring(F.col("first"), -2, 2).alias("ending")).agg(
        F.sum("f").alias("ef"), F.count(F.lit(1)).alias("en"))
    totals = labelled.agg(F.sum("f"), F.count(F.lit(1))).first()
    prior = (totals[0] + 1) / (totals[1] + 2) if totals[1] else 0.5
    return by_name, by_end, prior


def predict_sex(rows: DataFrame, by_name: DataFrame, by_end: DataFrame, prior: float) -> DataFrame:
    """Adds ``predicted`` and ``probability``: the first name's smoothed share when seen,
    else the name ending's, else the overall share."""
    f = rows.withColumn("first", first_name(F.col("nome"))).withColumn("ending", F.substring(F.col("first"), -2, 2))
    f = f.join(by_name, "first", "left").join(by_end, "ending", "left")
    p_f = (F.when(F.col("n").isNotNull(), (F.col("nf") + 1) / (F.col("n") + 2))
           .when(F.col("en").isNotNull(), (F.col("ef") + 1) / (F.col("en") + 2))
           .otherwise(F.lit(prior)))
    f = f.withColumn("_pf", p_f)
    return f.withColumn("predicted", F.when(F.col("_pf") >= 0.5, F.lit("F")).otherwise(F.lit("M"))).withColumn(
        "probability", F.greatest(F.col("_pf"), 1 - F.col("_pf"))).drop(
        "_pf", "first", "ending", "nf", "n", "ef", "en")


def impute_sex_from_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted sex for tax rows whose sex is missing, learned from first names.

    Rows whose tax ID ends in 7 are held out of training, so the same model
    can be checked on them.
    """
    tax = read_table(spark, source_dir, "tax_registry")
    training = tax.where(~F.col("num_cpf").endswith("7"))
    by_name, by_end, prior = sex_model(training)
    missing = tax.where((F.col("ind_sexo").isNull() | F.col("ind_sexo").isin("", "I")) &
                        not_blank(F.trim(F.col("nome"))))
    return predict_sex(missing.select("num_cpf", "nome"), by_name, by_end, prior).select(
        "num_cpf", "predicted", "probability")


def _name_tokens(column):
    return F.array_distinct(F.filter(F.split(normal_name(column), " "), lambda t: t != ""))


def party_kind_model(rows: DataFrame) -> tuple[DataFrame, dict]:
    """Naive Bayes over name tokens: per-token document counts for each class, and class totals."""
    lab = rows.select(_name_tokens(F.col("pess_nm_pessoa")).alias("toks"),
                      F.col("pesf_pess_dk").isNotNull().cast("int").alias("nat"))
    per_token = lab.select("nat", F.explode("toks").alias("tok")).groupBy("tok").agg(
        F.sum("nat").alias("tn"), F.sum(1 - F.col("nat")).alias("to"))
    t = lab.agg(F.sum("nat").alias("dn"), F.sum(1 - F.col("nat")).alias("do")).first()
    return per_token, {"dn": t["dn"] or 0, "do": t["do"] or 0}


def party_kind_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that a named party is a natural person, from the words of its name.

    Bernoulli naive Bayes over distinct name tokens, trained on parties whose
    key does not end in 0 (those are held out for checking).
    """
    people = read_table(spark, source_dir, "party_people").where(not_blank(F.trim(F.col("pess_nm_pessoa"))))
    per_token, tot = party_kind_model(people.where(F.col("pess_dk") % 10 != 0))
    dn, do = tot["dn"], tot["do"]
    prior = math.log((dn + 1) / (do + 1))
    # Log-likelihood ratio of a present token, with add-one smoothing.
    llr = F.log((F.col("tn") + 1) / F.lit(dn + 2)) - F.log((F.col("to") + 1) / F.lit(do + 2))
    toks = people.select("pess_dk", F.explode(_name_tokens(F.col("pess_nm_pessoa"))).alias("tok"))
    scores = toks.join(per_token.select("tok", llr.alias("llr")), "tok", "left").groupBy("pess_dk").agg(
        F.sum(F.coalesce("llr", F.lit(0.0))).alias("s"))
    return (people.select("pess_dk").join(scores, "pess_dk", "left")
            .select("pess_dk", (1 / (1 + F.exp(-(F.lit(prior) + F.coalesce("s", F.lit(0.0)))))).alias("natural_prob"))
            .withColumn("natural", F.col("natural_prob") >= 0.5))


MATCH_FIELDS = ("tax_id", "name", "mother_name", "birth_date")
WEIGHT_SCHEMA = T.StructType([
    T.StructField("field", T.StringType()), T.StructField("m_probability", T.DoubleType()),
    T.StructField("u_probability", T.DoubleType()), T.StructField("agreement_weight", T.DoubleType()),
    T.StructField("disagreement_weight", T.DoubleType()), T.StructField("match_share", T.DoubleType()),
    T.StructField("pairs", T.LongType()), T.StructField("iterations", T.IntegerType()),
])


def _known(column: Column) -> Column:
    """Text, or NULL where it is blank."""
    return F.when(not_blank(column), column)


def _comparable_tax(ws: Workspace) -> DataFrame:
    return read_table(ws.spark, ws.source_dir, "tax_registry").select(
        "num_cpf", _known(F.col("num_cpf")).alias("tax_id"), _known(normal_name(F.col("nome"))).alias("name"),
        _known(normal_name(F.col("nome_mae"))).alias("mother_name"),
        F.when(plausible_birth(F.col("data_nascimento")), F.col("data_nascimento")).alias("birth_date"))


def _comparable_cards(ws: Workspace) -> DataFrame:
    return ws.table("latest_cards").select(
        F.col("nu_rg").alias("num_rg"), F.when(not_blank(F.col("nu_cpf")), pad_key(F.col("nu_cpf"))).alias("tax_id"),
        _known(normal_name(F.col("no_cidadao"))).alias("name"), _known(normal_name(F.col("no_maecidadao"))).alias("mother_name"),
        F.when(plausible_birth(F.col("dt_nascimento")), F.col("dt_nascimento")).alias("birth_date")).distinct()


def comparable(ws: Workspace) -> tuple[DataFrame, DataFrame]:
    """Tax rows and latest cards with the compared fields normalised alike.

    Blank text and placeholder birth dates are missing, hence NULL.
    """
    ws.builders.setdefault("comparable_tax", _comparable_tax)
    ws.builders.setdefault("comparable_cards", _comparable_cards)
    return ws.table("comparable_tax"), ws.table("comparable_cards")


def _pairs_agreeing(tax: DataFrame, cards: DataFrame, field_sets) -> DataFrame:
    """Distinct pairs that agree on all fields of at least one set, with each field's agreement.

    A field agrees (true), disagrees (false) or is missing on either side (NULL).
    """
    t = tax.select("num_cpf", *[F.col(f).alias(f"t_{f}") for f in MATCH_FIELDS])
    c = cards.select("num_rg", *[F.col(f).alias(f"c_{f}") for f in MATCH_FIELDS])
    joined = [t.join(c, [F.col(f"t_{f}") == F.col(f"c_{f}") for f in fields]) for fields in field_sets]
    return reduce(DataFrame.unionByName, joined).select(
        "num_cpf", "num_rg", *[(F.col(f"t_{f}") == F.col(f"c_{f}")).alias(f"{f}_agrees") for f in MATCH_FIELDS]).distinct()


def random_agreement(tax: DataFrame, cards: DataFrame) -> dict[str, float]:
    """Per field, the chance that a random (tax row, card) pair agrees, both values present.

    Computed exactly from value frequencies: the sum over values of the two
    sides' shares, one join of counts per value, no pairs formed.
    """
    def counts(df: DataFrame, name: str) -> DataFrame:
        values = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in MATCH_FIELDS])
        return df.select(F.inline(values)).where("value IS NOT NULL").groupBy("field", "value").agg(
            F.count(F.lit(1)).alias(name))

    totals = counts(tax, "a").join(counts(cards, "b"), ["field", "value"], "full").groupBy("field").agg(
        F.sum(F.col("a").cast("double") * F.col("b")).alias("both"), F.sum("a").alias("n"), F.sum("b").alias("m"))
    found = {r["field"]: (r["both"] or 0.0) / (r["n"] * r["m"]) for r in totals.collect() if r["n"] and r["m"]}
    return {f: found.get(f, 0.5) for f in MATCH_FIELDS}


def _clamp(x: float, least: float = 1e-6) -> float:
    return min(max(x, least), 1 - 1e-6)


def fit_match_weights(patterns: list, u: dict[str, float], all_pairs: int, max_iter: int = 500,
                      tol: float = 1e-10) -> tuple[dict, float, int]:
    """How often each field agrees in true matches, the share of matches among ``all_pairs``, and the rounds taken.

    Expectation-maximisation over the agreement patterns of candidate pairs;
    pairs that are no candidates count as non-matches.  Works on at most 3^4
    pattern rows, whatever the number of pairs, so it runs on the driver once
    Spark has counted the patterns.
    """
    m = {f: 0.9 for f in MATCH_FIELDS}
    p = sum(r["count"] for r in patterns) / 2 / max(all_pairs, 1)
    rounds = 0
    for rounds in range(1, max_iter + 1):
        matches, agreed, present = 0.0, dict.fromkeys(MATCH_FIELDS, 0.0), dict.fromkeys(MATCH_FIELDS, 0.0)
        for row in patterns:
            is_match, is_other = p, 1 - p
            seen = {f: row[f"{f}_agrees"] for f in MATCH_FIELDS if row[f"{f}_agrees"] is not None}
            for f, agrees in seen.items():
                is_match *= m[f] if agrees else 1 - m[f]
                is_other *= u[f] if agrees else 1 - u[f]
            weight = row["count"] * is_match / (is_match + is_other) if is_match else 0.0
            matches += weight
            for f, agrees in seen.items():
                agreed[f] += weight * agrees
                present[f] += weight
        new = {f: _clamp(agreed[f] / present[f]) if present[f] else m[f] for f in MATCH_FIELDS}
        moved = max(abs(new[f] - m[f]) for f in MATCH_FIELDS)
        m, p = new, matches / max(all_pairs, 1)
        if moved < tol:
            break
    return m, p, rounds


def match_weights(ws: Workspace) -> DataFrame:
    """The weights of :func:`match_weight_estimation`, materialised once per workspace."""
    ws.builders.setdefault("match_weights", _match_weights)
    return ws.table("match_weights")


def _match_weights(ws: Workspace) -> DataFrame:
    tax, cards = comparable(ws)
    # Either the tax ID or two other fields agree in nearly every true match.
    candidates = _pairs_agreeing(tax, cards, [("tax_id",), ("name", "birth_date"), ("mother_name", "birth_date")])
    agreements = [f"{f}_agrees" for f in MATCH_FIELDS]
    patterns = [r.asDict() for r in candidates.groupBy(*agreements).count().collect()]
    u = {f: _clamp(x, 1e-12) for f, x in random_agreement(tax, cards).items()}
    m, p, rounds = fit_match_weights(patterns, u, tax.count() * cards.count())
    pairs = sum(r["count"] for r in patterns)
    rows = [(f, m[f], u[f], math.log2(m[f] / u[f]), math.log2((1 - m[f]) / (1 - u[f])), p, pairs, rounds) for f in MATCH_FIELDS]
    return ws.spark.createDataFrame(rows, WEIGHT_SCHEMA)


def match_weight_estimation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-field agreement weights (log2 m/u) estimated without labels.

    u comes from the agreement of random pairs; m and the share of matches among
    all pairs come from expectation-maximisation over the agreement patterns of
    candidate pairs.
    """
    return match_weights(workspace(spark, source_dir))


def sufficient_fields(agreement: dict[str, float], disagreement: dict[str, float], least: float) -> list[tuple[str, ...]]:
    """The smallest sets of fields of which every pair scoring ``least`` or more agrees on at least one set."""
    found: list[tuple[str, ...]] = []
    for size in range(len(agreement) + 1):
        for fields in combinations(agreement, size):
            best = sum(agreement[f] if f in fields else max(0.0, disagreement[f]) for f in agreement)
            if best >= least and not any(set(s) <= set(fields) for s in found):
                found.append(fields)
    return found


def person_match_scores(spark: SparkSession, source_dir: str, threshold: float = 0.5) -> DataFrame:
    """Pairs of tax row and ID card that are a match with a probability of ``threshold`` or more.

    The weights tell which fields must agree for a pair to get that far; one
    join for each such set of fields finds every pair without comparing all.
    """
    ws = workspace(spark, source_dir)
    weights = {r["field"]: r for r in match_weights(ws).collect()}
    p = weights[MATCH_FIELDS[0]]["match_share"]
    agree = {f: weights[f]["agreement_weight"] for f in MATCH_FIELDS}
    differ = {f: weights[f]["disagreement_weight"] for f in MATCH_FIELDS}
    least = math.log2(threshold / (1 - threshold) * (1 - p) / p) if p else math.inf
    if least <= 0:
        raise ValueError(f"threshold {threshold} is no higher than the share of matches among all pairs")
    tax, cards = comparable(ws)
    field_sets = sufficient_fields(agree, differ, least) or [MATCH_FIELDS]
    score = sum((F.when(F.col(f"{f}_agrees"), agree[f]).when(~F.col(f"{f}_agrees"), differ[f]).otherwise(0.0)
                 for f in MATCH_FIELDS), F.lit(0.0))
    odds = F.pow(F.lit(2.0), F.col("score")) * p
    merged = ws.table("pessoa_fisica_base").where("num_cpf IS NOT NULL AND num_rg IS NOT NULL").select(
        "num_cpf", "num_rg", F.lit(True).alias("_merged")).distinct()
    return (_pairs_agreeing(tax, cards, field_sets).withColumn("score", score).where(F.col("score") >= least)
            .withColumn("match_probability", odds / (odds + 1 - p))
            .join(merged, ["num_cpf", "num_rg"], "left")
            .withColumn("merged", F.coalesce("_merged", F.lit(False))).drop("_merged"))
