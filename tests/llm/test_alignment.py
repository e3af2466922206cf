import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linkgraph.llm import token_alignment


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment.TokenizerPair.read(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")


def _texts():
    draw = random.Random(5)
    signs = "  \t\n\r\x85\xa0　aaB'sltdé漢1２½.,!▁\x00\x1c\U0001f600"
    words = "the of thinking unbelievable Straße naïve 12,345 <|endoftext|> <s> it's 漢字 ".split(" ")
    return [None, "", " ", "a ", "x" * 3000, " " * 3000, "a▁b", "same text", "same text",
            *["".join(draw.choices(signs, k=draw.randrange(25))) for _ in range(300)],
            *[" ".join(draw.choices(words, k=40)) for _ in range(40)]]


def _plain(texts, tokenizers):
    """Encode whole texts with each library and walk through their tokens byte by byte."""
    folder = os.environ["TOKENIZER_DIR"]
    bpe = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    bpe.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    names = tokenizers.a[1], tokenizers.b[1]
    rows, docs = [], Counter()
    for text in texts:
        ids = (bpe.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)) if text else ([], [])
        joined = [b"".join(n[i] for i in one) for n, one in zip(names, ids)]
        if not text or any(whole != (" " + text).encode() for whole in joined):
            rows.append(([], [], Counter()))
            continue
        owners = [[k for k, i in enumerate(one) for _ in n[i]] for n, one in zip(names, ids)]
        links = Counter((ids[0][a], ids[1][b]) for a, b in set(zip(*owners)))
        groups, cut = [], (0, 0)
        for a, b, next_a, next_b in zip(*owners, owners[0][1:] + [-1], owners[1][1:] + [-1]):
            if a != next_a and b != next_b:
                groups.append((ids[0][cut[0]:a + 1], ids[1][cut[1]:b + 1]))
                cut = a + 1, b + 1
        rows.append((ids, groups, links))
        docs.update(links.keys())
    highest = defaultdict(int)
    for (a, _), n in docs.items():
        highest[a] = max(highest[a], n)
    shown = lambda groups: ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
    return [(len(ids[0]), len(ids[1]), len(groups), sum(links.values()),
             sum(n for pair, n in links.items() if docs[pair] == highest[pair[0]]), sum(n * docs[pair] for pair, n in links.items()),
             sha256(shown(groups).encode()).hexdigest()) if links else (0, 0, 0, 0, 0, 0, "") for ids, groups, links in rows]


@pytest.mark.parametrize("frequent", [token_alignment.FREQUENT_PAIRS, 20])
def test_scores_equal_a_plain_alignment(spark, tokenizers, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)  # with few of them most counts come from the join
    texts = _texts()
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("links", F.lit("an extra column"))
    rows = {r[0]: tuple(r)[1:] for r in token_alignment.score_alignments(df, tokenizers).collect()}
    assert [rows[i] for i in range(len(texts))] == _plain(texts, tokenizers)


def test_groups_of_a_text(spark, tokenizers):
    df = spark.createDataFrame([(None, " unbelievable  thinkers\n"), (1, None)], "doc_id long, text string")
    whole, none = sorted(token_alignment.align_texts(df, tokenizers).collect(), key=lambda r: r["doc_id"] or 0)
    assert none["a_ids"] == none["b_groups"] == []
    sides = [defaultdict(bytes), defaultdict(bytes)]
    for side, (names, ids, groups) in enumerate([(tokenizers.a[1], whole["a_ids"], whole["a_groups"]),
                                                 (tokenizers.b[1], whole["b_ids"], whole["b_groups"])]):
        for i, group in zip(ids, groups):
            sides[side][group] += names[i]
    assert sides[0] == sides[1] and sorted(sides[0]) == list(range(len(sides[0])))
    assert b"".join(sides[0].values()) == b"  unbelievable  thinkers\n"


def test_empty_table(spark, tokenizers):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.score_alignments(df, tokenizers).count() == token_alignment.align_texts(df, tokenizers).count() == 0
