import json
import os
import random
import tempfile
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linkgraph.operators import search as S
from linkgraph.operators.sink import PushFailed, push_documents
from linkgraph.plans import search_jobs
from linkgraph.sources.shipping import ship_package


def test_pack_and_unpack_round_trip_awkward_elements(spark):
    arrays = [[], ["a#b"], ["x\\", "#", ""], ["b", "a", "c\\#d"], None]
    df = spark.createDataFrame([(i, a) for i, a in enumerate(arrays)], "k int, v array<string>")
    out = df.select("k", "v", S.pack_multivalued(F.col("v")).alias("p")).select(
        "k", "v", "p", S.unpack_multivalued(F.col("p")).alias("u")).orderBy("k").collect()
    assert out[0].p is None and out[0].u == []
    for r in out[1:4]:
        assert r.u == sorted(r.v)
    assert out[1].p == "a\\#b"


def test_pack_party_info_law_on_cases(spark, sf001):
    rows = search_jobs.pack_party_info(spark, sf001).collect()
    docs = {r.docu_dk: sorted(r.ds_info_personagem) for r in search_jobs.case_documents(spark, sf001).collect()}
    assert {r.docu_dk: r.unpacked for r in rows} == docs


class FolderCollection:
    """A client for tests that stores posted batches as JSON-lines files.

    ``post`` writes one file per batch, named by a hash of the batch's keys, so
    posting the same batch again replaces it (an upsert).  ``commit`` writes a
    marker.
    """

    def __init__(self, folder: str, key: str = "uuid"):
        self.folder = folder
        self.key = key

    def __call__(self) -> "FolderCollection":
        return self

    def post(self, batch: list[dict]) -> None:
        os.makedirs(self.folder, exist_ok=True)
        keys = "\n".join(sorted(str(d.get(self.key)) for d in batch))
        name = uuid.uuid5(uuid.NAMESPACE_OID, keys).hex
        tmp = os.path.join(self.folder, f".{name}.tmp-{uuid.uuid4().hex}")
        with open(tmp, "w", encoding="utf-8") as fh:
            for doc in batch:
                fh.write(json.dumps(doc, default=str, ensure_ascii=False) + "\n")
        os.replace(tmp, os.path.join(self.folder, f"{name}.jsonl"))

    def commit(self) -> None:
        os.makedirs(self.folder, exist_ok=True)
        with open(os.path.join(self.folder, "_COMMITTED"), "w", encoding="utf-8") as fh:
            fh.write("committed\n")

    def committed(self) -> bool:
        return os.path.exists(os.path.join(self.folder, "_COMMITTED"))

    def documents(self) -> list[dict]:
        docs = []
        if not os.path.isdir(self.folder):
            return docs
        for name in sorted(os.listdir(self.folder)):
            if name.endswith(".jsonl"):
                with open(os.path.join(self.folder, name), encoding="utf-8") as fh:
                    docs.extend(json.loads(line) for line in fh)
        return docs


class _Recorder(FolderCollection):
    """Counts batch sizes (written to the folder, so executors can report them)."""

    def post(self, batch):
        super().post(batch)
        with open(os.path.join(self.folder, "_sizes"), "a") as fh:
            fh.write(f"{len(batch)}\n")


class _Refusing(FolderCollection):
    def post(self, batch):
        raise ConnectionError("service unavailable")


def test_push_batches_then_commits_once(spark):
    ship_package(spark)
    folder = tempfile.mkdtemp(prefix="push-")
    df = spark.createDataFrame([(f"d{i}",) for i in range(5)], "uuid string").coalesce(1)
    client = _Recorder(folder)
    push_documents(df, client, batch_size=2, attempts=1, pause=0)
    assert open(os.path.join(folder, "_sizes")).read().split() == ["2", "2", "1"]
    assert client.committed() and sorted(d["uuid"] for d in client.documents()) == [f"d{i}" for i in range(5)]
    push_documents(df, client, batch_size=2, attempts=1, pause=0)
    assert len(client.documents()) == 5


def test_failing_push_raises_and_does_not_commit(spark):
    ship_package(spark)
    folder = tempfile.mkdtemp(prefix="push-")
    df = spark.createDataFrame([("d1",), ("d2",)], "uuid string").coalesce(1)
    client = _Refusing(folder)
    with pytest.raises(Exception):
        push_documents(df, client, batch_size=1, attempts=2, pause=0)
    assert not client.committed()
    assert issubclass(PushFailed, RuntimeError)


def test_lookup_matches_brute_force(spark, sf001):
    got = {(r.query, r.rank): (r.uuid, r.matched, r.tf_sum) for r in search_jobs.lookup_documents(spark, sf001).collect()}
    post = search_jobs.term_index(spark, sf001).where("collection = 'pessoa' AND field = 'nome'").collect()
    by_term = {}
    for p in post:
        by_term.setdefault(p.term, []).append((p.uuid, p.tf))
    names = {r.nome for r in search_jobs.read_table(spark, sf001, "watchlist").collect() if r.nome and r.nome.strip()}
    expected = {}
    for q in names:
        terms = set(q.lower().split())
        score = {}
        for t in terms:
            for uuid, tf in by_term.get(t, []):
                m, s = score.get(uuid, (0, 0))
                score[uuid] = (m + 1, s + tf)
        best = sorted(score.items(), key=lambda kv: (-kv[1][0], -kv[1][1], kv[0]))[:10]
        for i, (uuid, (m, s)) in enumerate(best, 1):
            expected[(q, i)] = (uuid, m, s)
    assert got == expected


def test_lookup_widens_from_rare_to_common_terms(spark):
    """Made-up names: every document has the common term, few have the rare ones."""
    docs = {f"d{i:03}": ["silva"] + ["ana"] * (i % 7 == 0) + ["zulmira"] * (i in (5, 70)) for i in range(200)}
    index = spark.createDataFrame([(t, d, 1) for d, terms in docs.items() for t in terms], "term string, uuid string, tf int")
    asked = {"rare": ["zulmira", "silva"], "mixed": ["zulmira", "ana", "silva"], "common": ["silva"], "unknown": ["xyz"]}
    queries = spark.createDataFrame([(q, t) for q, terms in asked.items() for t in terms], "query string, term string")
    got = {}
    for r in S.lookup(index, queries, k=4).orderBy("query", "rank").collect():
        got.setdefault(r.query, []).append((r.uuid, r.matched))
    expected = {}
    for q, terms in asked.items():
        score = sorted((-len(set(terms) & set(have)), d) for d, have in docs.items() if set(terms) & set(have))
        if score:
            expected[q] = [(d, -n) for n, d in score[:4]]
    assert got == expected


def test_lookup_with_long_documents_and_queries(spark):
    """Made-up documents of up to 14 words out of few, so that most queries tie."""
    draw = random.Random(4)
    words = [f"w{i}" for i in range(16)]
    docs = {f"d{i:03}": Counter(draw.choices(words, weights=range(1, 17), k=draw.choice([1, 2, 4, 14]))) for i in range(250)}
    index = spark.createDataFrame([(t, d, n) for d, held in docs.items() for t, n in held.items()], "term string, uuid string, tf long")
    asked = {f"q{i}": set(draw.sample(words, draw.choice([1, 2, 5, 11]))) for i in range(40)}
    queries = spark.createDataFrame([(q, t) for q, terms in asked.items() for t in terms], "query string, term string")
    got = {}
    for r in S.lookup(index, queries, k=5).orderBy("query", "rank").collect():
        got.setdefault(r.query, []).append((-r.matched, -r.tf_sum, r.uuid))
    assert got == {q: sorted((-len(terms & held.keys()), -sum(held[t] for t in terms), d)
                             for d, held in docs.items() if terms & held.keys())[:5] for q, terms in asked.items()}


def test_a_query_reads_few_rows_of_a_common_term(spark):
    index = spark.range(5000).selectExpr("explode(array('silva', 'n' || id)) AS term", "'d' || id AS uuid", "1 AS tf")
    lists = S.top_lists(index, 10)
    assert lists.where("terms = array('silva')").count() == 10


def test_collections_are_written_whole_whatever_the_batch_size(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    people = search_jobs.conform_documents(spark, src).count()
    for batch_size in (100, 100_000):
        rows = {r.collection: r for r in search_jobs.push_search_collections(spark, src, batch_size).collect()}
        assert set(rows) == {"veiculo", "documento", "empresa", "pessoa", "embarcacao"}
        assert all(r.committed for r in rows.values()) and rows["pessoa"].documents == people


def test_postings_are_counted_where_their_document_lies(spark):
    docs = spark.createDataFrame([("d1", "A b a", ["x y", None, "y"], "K"), ("d1", "A b a", ["x y", None, "y"], "K"), ("d2", None, None, None)],
                                 "uuid string, t string, m array<string>, e string")
    index = S.postings(docs, S.CollectionSpec("c", text=("t",), multi_text=("m",), exact=("e",)))
    assert sorted((r.field, r.term, r.uuid, r.tf) for r in index.collect()) == [
        ("e", "K", "d1", 1), ("m", "x", "d1", 1), ("m", "y", "d1", 2), ("t", "a", "d1", 2), ("t", "b", "d1", 1)]
    assert index._jdf.queryExecution().sparkPlan().toString().count("Aggregate") == 2
