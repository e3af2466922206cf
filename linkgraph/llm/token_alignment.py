"""Alignment of two tokenizers' tokens over the bytes of each text.

The tokens of both cover the same bytes.  Every token points to the token farthest
to the right that overlaps it; the last token before a common cut points to
itself.  Replacing each pointer by its target's own pointer doubles the distance
it spans, so after a few rounds over whole arrays every token points to the last
one of its group, which names the group.

Neither tokenizer has tokens that run from a word into the space behind it.  So a
task aligns each distinct word once, with the white space before it, all new words
of a batch together, and puts texts together from what it remembers.

Two tokens are linked if their bytes overlap.  How many documents hold a pair of
token ids linked is counted over the whole table.  Each document's links then look
up their counts: pairs above a threshold that only a bounded number can reach in a
broadcast table, the others, none of which is frequent, in a join.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import cached_property
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.llm.byte_bpe import SPLIT, byte_characters
from linkgraph.sources.scratch import ScratchTables
from linkgraph.sources.shipping import ship_package

#: Pairs of token ids whose counts are broadcast, at most.
FREQUENT_PAIRS = 200_000
#: Characters of the texts that are put together at once (a longer text goes alone), and of the words that a task remembers.
_BATCH_CHARS, _REMEMBERED_CHARS = 1 << 20, 1 << 21
#: Where a text is cut into words: before a space that follows something else than white space.
_WORD_START = re.compile(r"(?<=\S)(?= )")

#: What follows an id where groups are written out: another id of its side, the other side, another group, another word.
_MARKS = ",|;\n"


class TokenizerPair:
    """A byte-level BPE vocabulary (A) and a sentencepiece model (B), whose encoders are built where they are used.

    A text gets a leading space, as B adds one.
    """

    def __init__(self, bpe_json: str, piece_model: bytes):
        self.bpe_json, self.piece_model = bpe_json, piece_model

    @classmethod
    def read(cls, bpe_path: str, piece_path: str) -> TokenizerPair:
        """From a tokenizer file in JSON and a sentencepiece model, both on this machine."""
        with open(bpe_path, encoding="utf-8") as bpe, open(piece_path, "rb") as pieces:
            return cls(bpe.read(), pieces.read())

    def __getstate__(self) -> dict:
        return {"bpe_json": self.bpe_json, "piece_model": self.piece_model}

    @cached_property
    def a(self) -> tuple[tiktoken.Encoding, list[bytes]]:
        """The encoder and the bytes of each token."""
        described = json.loads(self.bpe_json)
        special = {token["content"] for token in described["added_tokens"]}
        back = {letter: byte for byte, letter in enumerate(byte_characters())}
        ranks = {bytes(back[c] for c in token): rank for token, rank in described["model"]["vocab"].items() if token not in special}
        names = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            names[rank] = token
        return tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), names

    @cached_property
    def b(self) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
        """The encoder and the bytes of each token."""
        pieces = sentencepiece.SentencePieceProcessor(model_proto=self.piece_model)
        names = [pieces.id_to_piece(i).replace("\u2581", " ") for i in range(pieces.get_piece_size())]
        if any(_WORD_START.search(name) for name in names):
            raise ValueError("a token runs from a word into the space behind it")
        return pieces, [bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.encode() for i, name in enumerate(names)]

    def encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Token ids of both for distinct pieces of text that start with a space; none where they do not give back its bytes."""
        (bpe, a_names), (pieces, b_names) = self.a, self.b
        a_ids = [bpe.encode_ordinary(word) for word in words]
        b_ids = pieces.encode([word[1:] for word in words], num_threads=1)
        if " " in words:  # a space that ends a text
            b_ids[words.index(" ")] = [pieces.piece_to_id("\u2581")]

        def same(some: slice) -> bool:
            whole = "".join(words[some]).encode()
            return all(b"".join([names[i] for one in ids[some] for i in one]) == whole
                       for names, ids in ((a_names, a_ids), (b_names, b_ids)))

        if not same(slice(None)):
            for n in range(len(words)):
                if not same(slice(n, n + 1)):
                    a_ids[n] = b_ids[n] = []
        return a_ids, b_ids


def group_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of A and of B the last B token of its group, from the bytes where tokens end."""
    size = len(a_ends)
    own = np.arange(len(b_ends)) + size
    to_b, to_a = np.searchsorted(b_ends, a_ends) + size, np.searchsorted(a_ends, b_ends)
    points_to = np.concatenate([to_b, np.where(a_ends[to_a] == b_ends, own, to_a)]) if size else own
    while not np.array_equal(further := points_to[points_to], points_to):
        points_to = further
    return points_to[:size] - size, points_to[size:] - size


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of an A and a B token that share a byte, by A token."""
    first = np.searchsorted(b_ends, np.concatenate([[0], a_ends])[:-1], side="right")
    count = np.searchsorted(b_ends, a_ends) - first + 1
    return np.repeat(np.arange(len(a_ends)), count), _runs(first, count)


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length says."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


class _Lists:
    """A growing number of lists of whole numbers, laid end to end."""

    def __init__(self):
        self.values, self.ends = np.zeros(0, dtype=np.int64), np.zeros(1, dtype=np.int64)

    def extend(self, values: np.ndarray, lengths: np.ndarray) -> None:
        self.values = np.concatenate([self.values, values])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])

    def take(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists of these numbers end to end, and their lengths."""
        lengths = self.ends[which + 1] - self.ends[which]
        return self.values[_runs(self.ends[which], lengths)], lengths


class Aligner:
    """Aligns words, each distinct one once, and remembers them by number."""

    def __init__(self, tokenizers: TokenizerPair):
        self.tokenizers = tokenizers
        self.widths = [np.array([len(token) for token in names]) for _, names in (tokenizers.a, tokenizers.b)]
        self.parts = [f"{i}{mark}" for i in range(max(map(len, self.widths))) for mark in _MARKS]
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.held = 0
        #: Ids and group labels of A's and B's tokens, pairs of linked ids, and the groups as text.
        self.ids, self.groups, self.links = (_Lists(), _Lists()), (_Lists(), _Lists()), _Lists()
        self.shown: list[str] = []

    def words(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word of the texts and how many each text has; none for a text that cannot be aligned."""
        if self.held > _REMEMBERED_CHARS:
            self.forget()
        cut = [_WORD_START.split(" " + text) if text else [] for text in texts]
        new = list({word for words in cut for word in words if word not in self.numbers})
        self.held += sum(map(len, new))
        if new:
            self._learn(new)
        numbers = [list(map(self.numbers.__getitem__, words)) for words in cut]
        numbers = [[] if -1 in found else found for found in numbers]
        return np.array([n for found in numbers for n in found], dtype=np.int64), np.array([len(found) for found in numbers])

    def _learn(self, words: list[str]) -> None:
        coded = self.tokenizers.encode(words)
        lengths = [np.array(list(map(len, one))) for one in coded]
        ids = [np.array([i for word in one for i in word], dtype=np.int64) for one in coded]
        ends = [np.cumsum(width[i]) for width, i in zip(self.widths, ids)]
        owner = [np.repeat(np.arange(len(words)), length) for length in lengths]
        last = group_ends(*ends)
        labels = np.unique(last[1])
        first_label = np.searchsorted(labels, np.cumsum(lengths[1]) - lengths[1])
        for side in (0, 1):
            self.ids[side].extend(ids[side], lengths[side])
            self.groups[side].extend(np.searchsorted(labels, last[side]) - first_label[owner[side]], lengths[side])
        a, b = overlaps(*ends)
        self.links.extend(ids[0][a] << 32 | ids[1][b], np.bincount(owner[0][a], minlength=len(words)))
        shown = iter(self._show(ids, last, owner))
        for word, found in zip(words, coded[0]):
            self.numbers[word] = len(self.shown) if found else -1
            self.shown.append(next(shown) if found else "")

    def _show(self, ids: list[np.ndarray], last: tuple[np.ndarray, np.ndarray], owner: list[np.ndarray]) -> list[str]:
        """The ids of each word's groups, as ``a1,a2|b1;a3|b2``."""
        place = np.concatenate([2 * last[0], 2 * last[1] + 1])
        order = np.argsort(place, kind="stable")
        place, owner = place[order], np.concatenate(owner)[order]
        same_word = np.diff(owner, append=-1) == 0
        mark = np.where(np.diff(place, append=-1) == 0, 0, np.where(place % 2 == 0, 1, np.where(same_word, 2, 3)))
        codes = np.concatenate(ids)[order] * len(_MARKS) + mark
        return "".join(map(self.parts.__getitem__, codes.tolist())).split("\n")

    def size(self, number: int) -> int:
        """How many groups a word has."""
        ends = self.groups[1].ends
        return int(self.groups[1].values[ends[number + 1] - 1]) + 1 if ends[number + 1] > ends[number] else 0


def _per_text(lengths: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The sum of the lengths of each text's words."""
    total = np.concatenate([[0], np.cumsum(lengths)])
    ends = np.cumsum(words)
    return total[ends] - total[ends - words]


def _list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    values = values if isinstance(values, pa.Array) else pa.array(values.astype(np.int32))
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), values)


def _map_alignments(df: DataFrame, tokenizers: TokenizerPair, id: str, text: str, columns: str,
                    result: Callable[[Aligner, np.ndarray, np.ndarray], list[pa.Array]]) -> DataFrame:
    """``id`` and the ``columns`` that ``result`` makes of the texts' words."""
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(tokenizers)
    schema = f"{id} {df.schema[id].dataType.simpleString()}, {columns}"
    names = [id, *[c.split()[0] for c in columns.split(", ")]]

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(shared.value)
        for batch in batches:
            chars = pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_numpy().astype(np.int64)
            starts = np.flatnonzero(np.diff(np.cumsum(chars) // _BATCH_CHARS, prepend=-1))
            for low, high in zip(starts, [*starts[1:], len(batch)]):
                part = batch.slice(low, high - low)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *result(aligner, *aligner.words(part.column(1).to_pylist()))], names=names)

    return df.select(F.col(id), F.col(text).alias("_text")).mapInArrow(mapped, schema)


def align_texts(df: DataFrame, tokenizers: TokenizerPair, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, a_ids, b_ids, a_groups, b_groups)``: both tokenizers' ids and each token's group, numbered from 0.

    Groups end where tokens of both end.  A text that is NULL or empty, or whose
    tokens do not give back its bytes, has no tokens.  Every row gives one row;
    other columns are left out.
    """
    def result(aligner: Aligner, numbers: np.ndarray, words: np.ndarray) -> list[pa.Array]:
        sizes = np.array([aligner.size(n) for n in numbers.tolist()], dtype=np.int64)
        before = np.cumsum(sizes) - sizes  # groups before each word, first in the batch and then in its text
        before -= np.repeat(before[np.minimum(np.cumsum(words) - words, len(sizes) - 1)] if len(sizes) else words, words)
        found = []
        for lists, shift in ((aligner.ids, 0), (aligner.groups, before)):
            for side in lists:
                values, lengths = side.take(numbers)
                found.append(_list_array(values + np.repeat(shift, lengths) if lists is aligner.groups else values,
                                         _per_text(lengths, words)))
        return found

    return _map_alignments(df, tokenizers, id, text, "a_ids array<int>, b_ids array<int>, a_groups array<int>, b_groups array<int>",
                           result)


def aligned_links(df: DataFrame, tokenizers: TokenizerPair, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, n_a, n_b, n_groups, n_links, groups_sha256, links)``: as :func:`align_texts`, keeping digests and linked ids.

    ``links`` holds each pair of linked ids once, with the ``times`` it is linked in the text.
    """
    def result(aligner: Aligner, numbers: np.ndarray, words: np.ndarray) -> list[pa.Array]:
        ends = np.cumsum(words)
        texts = [";".join(map(aligner.shown.__getitem__, numbers[end - n:end].tolist())) for end, n in zip(ends, words)]
        pairs, lengths = aligner.links.take(numbers)
        n_links = _per_text(lengths, words)
        order = np.lexsort((pairs, owner := np.repeat(np.arange(len(words)), n_links)))
        pairs, owner = pairs[order], owner[order]
        first = np.flatnonzero((np.diff(pairs, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
        times = np.diff(first, append=len(pairs))
        links = pa.StructArray.from_arrays(
            [pa.array(v.astype(np.int32)) for v in (pairs[first] >> 32, pairs[first] & 0xFFFFFFFF, times)], names=["a", "b", "times"])
        tokens = [pa.array(_per_text(np.diff(ids.ends)[numbers], words)) for ids in aligner.ids]
        return [*tokens, pa.array([text.count("|") for text in texts], type=pa.int64()), pa.array(n_links),
                pa.array([sha256(text.encode()).hexdigest() if text else "" for text in texts]),
                _list_array(links, np.bincount(owner[first], minlength=len(words)))]

    return _map_alignments(df, tokenizers, id, text, "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                           "links array<struct<a:int,b:int,times:int>>", result)


def count_links(aligned: DataFrame) -> DataFrame:
    """``(a, b, docs, best)`` for each pair of ids in ``links``: how many rows hold it, and whether none of ``a``'s pairs is held by more."""
    counts = ScratchTables(aligned.sparkSession, "pairs").save(
        aligned.select(F.inline("links")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("docs")))
    return counts.join(counts.groupBy("a").agg(F.max("docs").alias("_most")), "a").select(
        "a", "b", "docs", (F.col("docs") == F.col("_most")).alias("best"))


def score_alignments(df: DataFrame, tokenizers: TokenizerPair, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)`` for each row of ``df``.

    A link's count is the number of rows in the whole table that hold its pair of
    ids linked.  ``count_sum`` adds up the counts of a text's links, ``n_best``
    counts the links whose count is the highest of their A id, ties included.
    ``groups_sha256`` is the digest of all groups as ``a1,a2|b1;a3|b2``.  Texts
    without tokens (see :func:`align_texts`) have zeros and an empty digest.
    """
    scratch = ScratchTables(df.sparkSession, "alignment")
    aligned = scratch.save(aligned_links(df, tokenizers, id, text).withColumn("_row", F.monotonically_increasing_id()))
    counts = scratch.save(count_links(aligned))
    # Fewer than FREQUENT_PAIRS pairs can each have more than that fraction of all links.
    frequent = F.col("docs") * FREQUENT_PAIRS > (counts.agg(F.sum("docs")).first()[0] or 0)
    links = aligned.select("_row", F.inline("links")).join(F.broadcast(counts.where(frequent)), ["a", "b"], "left")
    rare = links.where("docs IS NULL").drop("docs", "best").join(counts.where(~frequent), ["a", "b"])

    def added(found: DataFrame) -> DataFrame:
        return found.groupBy("_row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                         F.sum(F.col("times") * F.col("docs")).alias("count_sum"))

    scores = (added(links.where("docs IS NOT NULL")).unionByName(added(rare))
              .groupBy("_row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return aligned.join(scores, "_row", "left").select(
        id, "n_a", "n_b", "n_groups", "n_links", zero("n_best"), zero("count_sum"), "groups_sha256")
