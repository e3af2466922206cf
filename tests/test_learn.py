import math

import pandas as pd
from pyspark.sql import functions as F

from linkgraph.functions import not_blank, plausible_birth
from linkgraph.operators.names import normal_name
from linkgraph.plans import jobs, learn_jobs
from linkgraph.plans.persons import REASON_BY_ATTRIBUTES
from linkgraph.sources import read_table


def test_approx_distinct_names_within_bounds(spark, sf001):
    tax = read_table(spark, sf001, "tax_registry")
    exact = {r.sigla_uf: r.n for r in tax.groupBy("sigla_uf").agg(
        F.countDistinct(F.when(not_blank(F.col("nome")), F.col("nome"))).alias("n")).collect()}
    got = {r.sigla_uf: r.approx_names for r in learn_jobs.approx_distinct_names(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= (1 if n < 20 else 0.05 * n)


def test_top_mother_names_support_bounds(spark, sf001):
    rows = read_table(spark, sf001, "tax_registry").where(not_blank(F.col("nome_mae")))
    n = rows.count()
    exact = {r.nome_mae: r.c for r in rows.groupBy("nome_mae").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.nome_mae: r.approx_count for r in learn_jobs.approx_top_mother_names(spark, sf001).collect()}
    assert all(name in got for name, c in exact.items() if c >= 0.001 * n)
    assert all(exact[name] >= 0.0005 * n and abs(v - exact[name]) <= 0.0005 * n for name, v in got.items())


def test_birth_quartiles_are_dates_of_the_right_rank(spark, sf001):
    tax = read_table(spark, sf001, "tax_registry").where(plausible_birth(F.col("data_nascimento")))
    groups = {}
    for r in tax.select("sigla_uf", "data_nascimento").collect():
        groups.setdefault(r.sigla_uf, []).append(r.data_nascimento)
    for r in learn_jobs.approx_birth_quantiles(spark, sf001).collect():
        values = sorted(groups[r.sigla_uf])
        n = len(values)
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert hi >= lo, "quantile must be a value of the group"
            assert lo - (0.01 * n + 1) <= q * n <= hi + 0.01 * n + 1


def test_audit_sample_size_and_repeatability(spark, sf001):
    n = jobs.merge_persons(spark, sf001).where(F.col("motivo_juncao") == REASON_BY_ATTRIBUTES).count()
    a = {tuple(r) for r in learn_jobs.sample_match_audit(spark, sf001).collect()}
    b = {tuple(r) for r in learn_jobs.sample_match_audit(spark, sf001).collect()}
    assert a == b
    assert abs(len(a) - 0.05 * n) <= 4 * math.sqrt(0.0475 * n) + 1


def test_classifiers_reach_held_out_accuracy(spark, sf001):
    tax = read_table(spark, sf001, "tax_registry")
    by_name, by_end, prior = learn_jobs.sex_model(tax.where(~F.col("num_cpf").endswith("7")))
    held = tax.where(F.col("num_cpf").endswith("7") & F.col("ind_sexo").isin("M", "F") & not_blank(F.trim(F.col("nome"))))
    acc = learn_jobs.predict_sex(held, by_name, by_end, prior).agg(
        F.avg((F.col("predicted") == F.col("ind_sexo")).cast("double"))).first()[0]
    assert acc >= 0.95
    kinds = learn_jobs.party_kind_classifier(spark, sf001)
    people = read_table(spark, sf001, "party_people").where((F.col("pess_dk") % 10 == 0))
    joined = people.join(kinds, "pess_dk")
    acc = joined.agg(F.avg((F.col("natural") == F.col("pesf_pess_dk").isNotNull()).cast("double"))).first()[0]
    assert acc >= 0.95
    missing = learn_jobs.impute_sex_from_name(spark, sf001)
    assert missing.where(~F.col("predicted").isin("M", "F") | (F.col("probability") < 0.5)).count() == 0


def test_match_scores_find_every_likely_pair(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    w = {r.field: r for r in learn_jobs.match_weight_estimation(spark, src).collect()}
    assert set(w) == set(learn_jobs.MATCH_FIELDS)
    assert all(r.agreement_weight > 0 > r.disagreement_weight for r in w.values())
    assert w["tax_id"].m_probability > 0.9
    tax, cards = (df.toPandas() for df in learn_jobs.comparable(jobs.workspace(spark, src)))
    share = w["tax_id"].match_share
    expected = set()
    for card in cards.itertuples():
        for row in tax.itertuples():
            seen, score = [], 0.0
            for f in learn_jobs.MATCH_FIELDS:
                a, b = getattr(card, f), getattr(row, f)
                agrees = None if pd.isna(a) or pd.isna(b) else a == b
                score += 0 if agrees is None else w[f].agreement_weight if agrees else w[f].disagreement_weight
                seen.append(agrees)
            odds = share * 2**score
            if odds / (odds + 1 - share) >= 0.5:
                expected.add((row.num_cpf, card.num_rg, *seen))
    got = learn_jobs.person_match_scores(spark, src).collect()
    assert expected and sorted(map(str, expected)) == sorted(str(tuple(r)[:6]) for r in got)
    merged = {(r.num_cpf, r.num_rg) for r in jobs.merge_persons(spark, src).collect()}
    assert all(r.merged == ((r.num_cpf, r.num_rg) in merged) for r in got)


def test_fuzzy_names_match_brute_force(spark, data_dir):
    src = f"{data_dir}/sf0.01"

    def people(df, key, name, born):
        rows = df.select(key, normal_name(F.col(name)), born).where(F.col(born).isNotNull()).collect()
        return [(k, {f" {n} "[i:i + 3] for i in range(len(n))}, b) for k, n, b in rows if n]

    parties = people(read_table(spark, src, "party_people").where("pesf_pess_dk IS NOT NULL"),
                     "pess_dk", "pesf_nm_pessoa_fisica", "pesf_dt_nasc")
    born = {}
    for key, grams, day in people(read_table(spark, src, "tax_registry"), "num_cpf", "nome", "data_nascimento"):
        born.setdefault(day, []).append((key, grams))
    expected = {(a, b): len(x & y) / len(x | y) for a, x, day in parties for b, y in born.get(day, [])
                if len(x & y) >= 0.8 * len(x | y)}
    got = {(r.pess_dk, r.num_cpf): r.similarity for r in learn_jobs.fuzzy_name_candidates(spark, src).collect()}
    assert expected and got == expected
