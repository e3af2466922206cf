import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from linkgraph.llm import exact_dedup, mixing, simhash, vector_dedup
from linkgraph.llm.text import ascii_lower


def test_exact_copies_with_odd_rows(spark):
    rows = [(1, "Some Text"), (2, "some text"), (3, "SOME TEXT "), (4, None), (5, ""), (6, "É a"), (7, "é a"), (8, "É A"),
            (9, "x" * 200_000), (10, "x" * 199_999 + "y"), (10, "x" * 199_999 + "y"), (None, "some text")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("kept", F.lit("an extra column"))
    marked = exact_dedup.mark_exact_duplicates(df, keep="largest").select("doc_id", "keep_id", "group_size", "kept")
    assert sorted(map(tuple, marked.where("doc_id IS NOT NULL").collect())) == [
        (1, 2, 3, False), (2, 2, 3, True), (3, 3, 1, True), (4, 5, 2, False), (5, 5, 2, True), (6, 8, 2, False),
        (7, 7, 1, True), (8, 8, 2, True), (9, 9, 1, True), (10, 10, 2, False), (10, 10, 2, True)]
    assert exact_dedup.mark_exact_duplicates(df).where("kept").agg(F.min("keep_id")).first()[0] == 1
    assert exact_dedup.mark_exact_duplicates(df.limit(0)).count() == 0


def test_a_very_frequent_text_is_cut_into_pieces(spark):
    df = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "Hot").otherwise(F.col("id").cast("string")).alias("text"))
    marked = exact_dedup.mark_exact_duplicates(df)
    assert "_piece" in marked._jdf.queryExecution().toString()
    hot = marked.where("text = 'Hot'").select("keep_id", "group_size").distinct().collect()
    assert list(map(tuple, hot)) == [(0, 1000)] and marked.where("kept").count() == 2001


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_repeats_of_one_row_spread_over_tasks(spark, keep):
    df = spark.range(6000).selectExpr("IF(id % 3 = 0, id, 7) AS doc_id", "IF(id % 3 = 0, 't' || id, 'Same') AS text").unionByName(
        spark.createDataFrame([(None, "same"), (9, "same"), (9, "SAME")], "doc_id long, text string"))
    marked = exact_dedup.mark_exact_duplicates(df, keep=keep)
    same = marked.where("lower(text) = 'same'")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, False)  # tasks of so few rows would be joined into one
    tasks = same.groupBy(F.spark_partition_id()).count().collect()
    spark.conf.unset(coalesce)
    assert len(tasks) > 1 and max(r["count"] for r in tasks) < 2500
    assert [tuple(r) for r in same.select("keep_id", "group_size").distinct().collect()] == [(7 if keep == "smallest" else 9, 4003)]
    assert same.where("kept").count() == 1 and marked.where("kept").count() == 2001


def test_copies_equal_brute_force(spark):
    draw = random.Random(11)
    rows = [(draw.choice([None, *range(60)]), draw.choice([None, "", "a", "A", "b ", "É", "é", "long" * 40, "LONG" * 40 + "x"])) for _ in range(300)]
    found = exact_dedup.mark_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), keep="largest").collect()
    low = lambda text: (text or "").translate({c: c + 32 for c in range(65, 91)})
    groups = {}
    for doc, text in rows:
        groups.setdefault(low(text), []).append(doc)
    for r in found:
        group = groups[low(r["text"])]
        assert (r["keep_id"], r["group_size"]) == (max(d for d in group if d is not None), len(group))
    assert sorted(low(r["text"]) for r in found if r["kept"]) == sorted(groups)


def test_only_ascii_letters_change(spark):
    codes = [chr(c) for c in range(1, 0x3000)]
    rows = spark.createDataFrame([(c,) for c in codes], "c string").select("c", ascii_lower(F.col("c")).alias("low")).collect()
    assert all(r["low"] == (r["c"].lower() if r["c"] < "\x80" else r["c"]) for r in rows)


def _plain_fingerprint(text):
    words = [w for w in "".join(c if c not in "\t\n\v\f\r" else " " for c in text).split(" ") if w]
    low = [w.translate({c: c + 32 for c in range(65, 91)}) for w in words]
    shingles = [" ".join(low[i:i + 3]) for i in range(max(len(low) - 2, 1))] if low else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_equal_brute_force(spark):
    draw = random.Random(1)
    words = [f"Wort{n}é" for n in range(300)]
    texts = [None, "", " \n", "one", "one Two"]
    for _ in range(12):
        base = draw.choices(words, k=120)
        for _ in range(15):
            copy = list(base)
            copy[draw.randrange(120)] = draw.choice(words)
            texts.append(" ".join(copy))
    rows = simhash.simhash_groups(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("fp", F.lit("an extra column"))).collect()
    prints = {i: _plain_fingerprint(t or "") for i, t in enumerate(texts)}
    first = {i: i for i in prints}
    for _ in prints:
        first = {i: min(first[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    assert {r["doc_id"]: int(r["fingerprint"], 16) for r in rows} == prints
    assert {r["doc_id"]: r["component_id"] for r in rows} == first
    assert len(set(first.values())) < len(texts) - 50


def test_one_row_of_each_group_stays_whatever_its_identifier(spark):
    word = lambda n: " ".join(f"{n}w{i}" for i in range(200))
    rows = [(None, word(1)), (None, word(2)), (5, word(3)), (5, word(3)), (5, word(4)), (7, word(3)), (None, word(3)), (None, None),
            (9, ""), (None, word(5)), (None, word(5))]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("_row", F.lit("an extra column"))
    left = simhash.drop_near_copies(df)
    assert left.columns == df.columns
    assert sorted((r["doc_id"] or 0, (r["text"] or "")[:3]) for r in left.collect()) == [
        (0, "1w0"), (0, "2w0"), (0, "5w0"), (5, "3w0"), (5, "4w0"), (9, "")]
    assert simhash.drop_near_copies(df.limit(0)).count() == 0


def test_index_positions_cover_every_choice_of_five():
    from itertools import combinations
    assert len(simhash.INDEXED_POSITIONS) == 14
    assert all(any(set(p) <= set(five) for p in simhash.INDEXED_POSITIONS) for five in combinations(range(8), 5))
    with pytest.raises(ValueError):
        simhash.close_fingerprints(None, 4)


def test_fingerprints_of_an_empty_table(spark):
    assert simhash.simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_permutation_and_its_inverse(spark):
    for size in (1, 2, 97, 1000):
        there = mixing.permuted_index(F.col("id"), F.lit(size), F.lit(7))
        rows = spark.range(size).select("id", there.alias("at")).withColumn(
            "back", mixing.permuted_index(F.col("at"), F.lit(size), F.lit(7), inverse=True)).collect()
        assert sorted(r["at"] for r in rows) == list(range(size)) and all(r["id"] == r["back"] for r in rows)


def _targets(sizes, weights=(5, 2, 1)):
    """Share by weight, stop what is above three times its size, and share the rest again."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    full, left = {}, sum(sizes.values())
    while True:
        free = sum(weight[s] for s in order if s not in full)
        share = {s: left * weight[s] / free for s in order if s not in full} if free else {}
        above = [s for s, t in share.items() if t > 3 * sizes[s]]
        if not above:
            return full | share
        full |= {s: 3 * sizes[s] for s in above}
        left = sum(sizes.values()) - sum(full.values())


def test_mix_meets_its_targets(spark):
    draw = random.Random(2)
    rows = [(n, "w " * draw.randrange(900), draw.choice("aaaaaaabcdé")) for n in range(600)]
    rows += [(600, None, "b"), (601, " ", None), (602, "three more words", None), (603, "x " * 40_000, "b"), (604, None, "empty")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("taken", F.lit("an extra column"))
    mix = mixing.mix_documents(df).toPandas()
    again = mixing.mix_documents(df.repartition(7)).toPandas()
    assert mix.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()
    assert (mix.taken <= 3 * mix["size"]).all() and len(mix) == len(rows)
    mix["source"] = mix.doc_id.map({r[0]: r[2] for r in rows})
    sizes = {s: int(mix["size"][mix.source.isna() if s is None else mix.source == s].sum()) for s in {r[2] for r in rows}}
    for source, target in _targets(sizes).items():
        own = mix[mix.source.isna() if source is None else mix.source == source]
        assert own.target.tolist() == pytest.approx([target] * len(own)) and abs(own.taken.sum() - target) <= 1


def test_mix_of_an_empty_table_and_of_empty_texts(spark):
    df = spark.createDataFrame([(1, None, "a"), (2, "", None)], "doc_id long, text string, source string")
    assert {tuple(r) for r in mixing.mix_documents(df).collect()} == {(1, 0, 0, 0.0, 0), (2, 0, 0, 0.0, 0)}
    assert mixing.mix_documents(df.limit(0)).count() == 0
    assert mixing.mixed_documents(df).count() == 2 and mixing.mixed_blocks(df).count() == 0


def _mixed_rows():
    rows = [(n, " some  words\there" * (n % 7) + f" end{n}", "abc"[n % 3]) for n in range(300)]
    return rows + [(300, "long " * 9000, "b"), (301, "long " * 5000, None), (None, "no number", "a"), (7, "three more words", None),
                   (302, None, "c"), (303, " ", "c")]


def test_blocks_hold_what_the_mix_takes(spark):
    rows = _mixed_rows()
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("shard", F.lit("an extra column"))
    blocks = mixing.mixed_blocks(df).toPandas()
    assert (blocks.text.str.split().str.len() == blocks.words).all()
    filled = blocks.groupby(["shard", "position"]).words.sum()
    assert filled.max() == mixing.BLOCK_WORDS and (filled < mixing.BLOCK_WORDS).sum() <= 4 * 4  # one for each source and pass
    assert sorted(set(blocks.shard)) == list(range(blocks.shard.max() + 1))
    taken = mixing.mix_documents(df).where("taken > 0").groupBy("doc_id").agg(F.sum("taken").alias("taken")).toPandas()
    assert taken.set_index("doc_id").taken.to_dict().items() >= blocks.dropna().groupby("doc_id").words.sum().to_dict().items()


def test_mixed_documents_meet_the_targets(spark):
    rows = _mixed_rows()
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("_size", F.lit("an extra column"))
    mixed = mixing.mixed_documents(df)
    assert mixed.columns == df.columns
    mixed = mixed.toPandas()
    sizes = {s: sum(len((r[1] or "").split()) for r in rows if r[2] == s) for s in ("a", "b", "c", None)}
    for source, target in _targets(sizes).items():
        own = mixed[mixed.source.isna() if source is None else mixed.source == source]
        assert abs(own.text.fillna("").str.split().str.len().sum() - target) <= 1
    texts = {(r[0], r[2]): r[1] for r in rows if r[0] is not None}
    assert all(t in texts[i, s] for i, s, t in zip(mixed.doc_id, mixed.source, mixed.text) if i == i and t is not None)
    assert len(mixed[mixed.doc_id.isin([302, 303])]) == 2


def test_nearest_lattice_points():
    points = np.random.default_rng(0).normal(size=(300, 8)) * 2
    near = vector_dedup.nearest_e8(points)
    distance = ((points - near)**2).sum(axis=1)
    assert (distance <= 1 + 1e-9).all()  # no point is further than 1 from the lattice
    for step in vector_dedup.STEPS:
        assert (((points - near - step)**2).sum(axis=1) >= distance - 1e-9).all()
    assert len(np.unique(vector_dedup.STEPS, axis=0)) == 240


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "TILE", 16)  # so that groups are cut into tiles
    rng = np.random.default_rng(4)
    base = rng.normal(size=(30, 24))
    vectors = [b + rng.normal(size=24) * draw for b in base for draw in rng.uniform(0, 0.3, 20)]
    vectors = [v.astype(np.float32).tolist() for v in vectors] + [vectors[0].astype(np.float32).tolist()] * 3
    odd = [None, [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [1.0, 2.0], []]
    df = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<float>").withColumn("id", F.lit("extra"))
    rows = {r["vec_id"]: r for r in vector_dedup.vector_groups(df).collect()}
    units = np.array(vectors, dtype=float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    found = sum(rows[i]["n_links"] for i in range(len(vectors)))
    assert all(rows[i]["n_links"] <= n for i, n in enumerate(linked.sum(axis=1)))
    assert found >= 0.95 * linked.sum() > 1000
    for i in range(len(vectors), len(vectors) + len(odd)):
        assert (rows[i]["n_links"], rows[i]["component_id"], rows[i]["kept"]) == (0, i, True)
    assert vector_dedup.vector_groups(df.limit(0)).count() == 0


def _unit(rows):
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def test_unrelated_vectors_do_not_meet_more_often_in_a_larger_table():
    met = {}
    for n in (20_000, 80_000):
        units = _unit(np.random.default_rng(n).normal(size=(n, 64)))
        _, listed = np.unique(vector_dedup.cells(units, vector_dedup.points_per_cell(n)), return_counts=True)
        met[n] = (listed * (listed - 1)).sum() / n
    assert met[80_000] <= met[20_000] < 5


@pytest.mark.parametrize("blocks", [2, 3, 4])
def test_close_vectors_share_a_cell_however_many_points_name_it(blocks):
    rng = np.random.default_rng(blocks)
    a = _unit(rng.normal(size=(1500, 64)))
    away = rng.normal(size=a.shape)
    away = _unit(away - (away * a).sum(axis=1, keepdims=True) * a)
    near = 0.955 * a + (1 - 0.955**2)**0.5 * away
    first, second = (np.sort(vector_dedup.cells(units, blocks)) for units in (a, near))
    assert np.mean([len(np.intersect1d(x, y)) > 0 for x, y in zip(first, second)]) > 0.97
