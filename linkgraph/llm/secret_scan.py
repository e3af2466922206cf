"""Secrets in texts: known formats, and values that would be hard to guess where a credential is named.

The cost of guessing a value is that of its cheapest segmentation into common
words, dates, repeats, keyboard walks and characters tried one by one.  Common
words are those of passwords, and the most frequent ones of the texts themselves.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from math import log, log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.llm.spans import SPANS
from linkgraph.sources.scratch import ScratchTables
from linkgraph.sources.shipping import ship_package

KINDS = ("assign", "access", "hex")
#: Kind of the spans that only their guess cost gives away.
GUESSED = "guess"
#: Bits that a guesser must spend on a value before it counts as a secret.
LEAST_BITS = 40.0

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|bearer|auth|(?:api|access|private)[_-]?key)"""
    r"""["']?\x20*[:=]\x20*["']?([^\s"']{8,})""", re.I | re.A)

#: Common parts of passwords, most common first.
COMMON_WORDS = (
    "password", "admin", "welcome", "login", "qwerty", "letmein", "master", "hello", "dragon", "monkey", "secret", "love",
    "sunshine", "princess", "football", "baseball", "shadow", "summer", "winter", "spring", "autumn", "test", "user", "guest",
    "root", "pass", "changeme", "default", "example", "sample", "token", "string", "value", "your", "here", "none", "null",
    "true", "false", "enabled", "disabled", "required", "monday", "friday", "january", "december", "company", "server")
_RANKS = {word: rank for rank, word in enumerate(COMMON_WORDS, 1)}
#: Most words taken from the texts; they are sent to every task (about 1 MB).
TEXT_WORDS = 20_000
#: A word counts as common if so many texts hold it.  What is in fewer may be a secret told in prose.
LEAST_TEXTS = 3
_LONGEST = 20
_WORD = rf"(?<![\p{{L}}\p{{N}}_])\p{{L}}{{3,{_LONGEST}}}+(?![\p{{L}}\p{{N}}_])"
_DATE = re.compile(r"(?:19|20)\d\d(?:([-/.]?)(?:0\d|1[0-2])\1(?:[0-2]\d|3[01]))?|(?:[0-2]\d|3[01])([-/.]?)(?:0\d|1[0-2])\2(?:19|20)\d\d")
_REPEAT = re.compile(r"(.{1,8}?)\1{2,}", re.S)
#: What separates the words of addresses, paths and code, and a part that is a plain word.
_SEPARATORS, _PLAIN = re.compile(r"[\s/\\.,:;_=&?|<>(){}\[\]\"'-]+"), re.compile(r"[^\W\d_]?(?:[a-z]+|[A-Z]+)")
_KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
_KEYS = {key: (row, at) for row, keys in enumerate(_KEY_ROWS) for at, key in enumerate(keys)}


def _adjacent(a: str, b: str) -> bool:
    (row, at), (other_row, other_at) = _KEYS.get(a, (9, 0)), _KEYS.get(b, (99, 0))
    return a != b and abs(row - other_row) <= 1 and abs(at - other_at) <= 1


def _character_bits(c: str) -> float:
    return log2(10 if c.isdigit() else 26 if c.isalpha() and c.isascii() else 33 if c.isascii() else 100)


def frequent_words(df: DataFrame, text: str = "text", most: int = TEXT_WORDS) -> list[str]:
    """The words that most texts hold, most frequent first, without the values that stand beside a credential's name.

    There are ``most`` of them at the most; words about as frequent as each other are taken or left together.
    """
    prose = F.regexp_replace(F.col(text), f"(?i){_CONTEXT.pattern}", " ")
    words = df.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower(prose), F.lit(_WORD), F.lit(0)))).alias("word"))
    # In steps of a tenth the counts have a few hundred values, whatever the number of words.
    step = F.floor(F.log("count") / log(1.1)).cast("int")
    counts = ScratchTables(df.sparkSession, "words").save(
        words.groupBy("word").count().where(F.col("count") >= LEAST_TEXTS).withColumn("step", step))
    total, least = 0, None
    for row in sorted(counts.groupBy("step").agg(F.count(F.lit(1)).alias("n")).collect(), reverse=True):
        total += row["n"]
        if total > most:
            break
        least = row["step"]
    if least is None:
        return []
    return [r["word"] for r in sorted(counts.where(F.col("step") >= least).collect(), key=lambda r: (-r["count"], r["word"]))]


def guess_bits(value: str, ranks: dict[str, int] = _RANKS) -> float:
    """Least number of bits a guesser spends on ``value`` over all its segmentations; ``ranks`` are those of common words."""
    low, n = value.lower(), len(value)
    best = [0.0] + [float("inf")] * n
    repeat_end = walk_end = 0
    for i in range(n):
        steps = [(i + 1, _character_bits(value[i]))]
        for end in range(i + 3, min(n, i + _LONGEST) + 1):
            if rank := ranks.get(low[i:end]):
                steps.append((end, log2(rank) + 1 + (value[i:end] != low[i:end])))
        if found := _DATE.match(value, i):
            steps.append((found.end(), log2(120 * (365 if found.end() - i > 4 else 1))))
        if i >= repeat_end and (found := _REPEAT.match(value, i)):
            repeat_end = found.end()
            unit = found[1]
            steps.append((repeat_end, sum(map(_character_bits, unit)) + log2((repeat_end - i) // len(unit))))
        if i >= walk_end:
            end = i + 1
            while end < n and _adjacent(low[end - 1], low[end]):
                end += 1
            if end - i >= 4:
                walk_end = end
                steps.append((end, log2(len(_KEYS)) + (end - i) / 2))
        for end, bits in steps:
            best[end] = min(best[end], best[i] + bits + 1)  # one bit to say how the segment was made
    return best[n]


def value_bits(value: str, bits: Callable[[str], float] = guess_bits) -> float:
    """The cost of guessing a value that may be an address, a path, code or a placeholder.

    Such values are long but made of words, each of which is easy.  So the value is
    cut at separators.  Parts made of letters only count by the hardest of them;
    parts that mix letters, digits or capitals add up, as those of a key in groups do.
    """
    parts = [part for part in _SEPARATORS.split(value) if part]
    words = [bits(part) for part in parts if _PLAIN.fullmatch(part)]
    return max([sum(bits(part) for part in parts if not _PLAIN.fullmatch(part)), *words])


def _reaches_beyond(text: str, start: int, end: int, taken: list[tuple[int, int]], at: int) -> bool:
    """Whether a part of the value from ``start`` to ``end`` is in none of the spans ``taken[at:]``.

    Punctuation that closes a value without quotes is not counted as a part of it.
    """
    if text[end:end + 1] not in ("'", '"'):
        end = start + len(text[start:end].rstrip(",;.:)]}>"))
    while at < len(taken) and taken[at][0] <= start < end:
        start = max(start, taken[at][1])
        at += 1
    return start < end


def secret_spans(text: str | None, least_bits: float = LEAST_BITS,
                 cost: Callable[[str], float] = value_bits) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret in a whole text, in characters, by start; ``cost`` is that of guessing a value."""
    text = text or ""
    found = []
    named = ":" in text or "=" in text
    if named:
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    if named:
        taken = sorted((start, end) for _, start, end in found)
        at = 0
        for m in _CONTEXT.finditer(text):
            start, end = m.span(1)
            while at < len(taken) and taken[at][1] <= start:
                at += 1
            if _reaches_beyond(text, start, end, taken, at) and cost(text[start:end]) >= least_bits:
                found.append((GUESSED, start, end))
    order = (*KINDS, GUESSED)
    return sorted(found, key=lambda s: (s[1], order.index(s[0])))


def find_secrets(df: DataFrame, id: str = "doc_id", text: str = "text", least_bits: float = LEAST_BITS) -> DataFrame:
    """``(id, spans)`` for each row: kind, start and end (exclusive, in characters) of every secret.

    A NULL text counts as empty.  A span of kind ``guess`` is a whole value; it
    overlaps those of known formats that cover only a part of the value.  The
    texts are read twice, first for their most frequent words.
    """
    ship_package(df.sparkSession)
    words = dict.fromkeys([*COMMON_WORDS, *frequent_words(df, text)])
    ranks = df.sparkSession.sparkContext.broadcast({word: rank for rank, word in enumerate(words, 1)})

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        cost = partial(value_bits, bits=lru_cache(maxsize=10_000)(partial(guess_bits, ranks=ranks.value)))
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t.as_py(), least_bits, cost)]
                     for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], names=[id, "spans"])

    return df.select(F.col(id), F.col(text).alias("_text")).mapInArrow(
        scanned, f"{id} {df.schema[id].dataType.simpleString()}, spans {SPANS}")
