"""Language identification by nearest centroids.

A text becomes a vector of byte trigrams (letters only, hashed to a fixed width),
weighted by the logarithm of their count and by IDF and scaled to length one.
Each language is represented by several centroids, found by clustering a bounded
sample of labelled texts, and a text takes the language of the nearest centroid
by cosine.  A text that is far from every centroid is rejected.  How far is learned
from labelled texts with about as many different trigrams: from how near they are
to centroids of their own language and to those of the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.sources.shipping import ship_package

#: Most labelled rows that a model is fitted on, shared evenly among the languages.
SAMPLE_ROWS = 3000
CENTROIDS = 6
WIDTH_BITS = 12
UNDETERMINED = "und"
#: A text is always rejected below this cosine to the nearest centroid.  Texts of a few words in a known language stay above.
LEAST_COSINE = 0.06
#: Least share of a language's texts for a centroid of their own: a few texts with a wrong label get none.
LEAST_SHARE = 0.03
#: Labelled texts of about one length that it takes to learn how near texts of that length are.
BAND_ROWS = 10
_CHUNK = 1 << 20
_LETTER = regex.compile(r"\p{L}")
#: A-Z in lower case, all other ASCII but a-z a space, bytes above ASCII as they are.
_FOLD = bytes(b if b >= 128 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def trigram_counts(text: str) -> np.ndarray:
    """How often each hashed trigram of the whole text occurs."""
    raw = np.frombuffer(b" " + text.encode().translate(_FOLD) + b" ", dtype=np.uint8)
    counts = np.zeros(1 << WIDTH_BITS, dtype=np.int64)
    for at in range(0, len(raw) - 2, _CHUNK):
        b = raw[at:at + _CHUNK + 2].astype(np.uint32)
        grams = (b[:-2] << np.uint32(16)) | (b[1:-1] << np.uint32(8)) | b[2:]
        slots = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - WIDTH_BITS)
        counts += np.bincount(slots[grams != 0x202020], minlength=len(counts))
    return counts


def _bands(counts: np.ndarray) -> np.ndarray:
    """For each row the number of different trigrams, as a power of two rounded down."""
    return np.log2(np.maximum((counts > 0).sum(axis=1), 1)).astype(int)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _cluster(rows: np.ndarray, k: int) -> np.ndarray:
    """Up to ``k`` centroids of unit vectors: spherical k-means from evenly spaced rows."""
    centres = rows[np.linspace(0, len(rows) - 1, min(k, len(rows))).astype(int)]
    for _ in range(12):
        nearest = (rows @ centres.T).argmax(axis=1)
        centres = _unit(np.stack([rows[nearest == c].sum(axis=0) for c in np.unique(nearest)]))
    sizes = np.bincount((rows @ centres.T).argmax(axis=1), minlength=len(centres))
    return centres[sizes >= LEAST_SHARE * len(rows)]


def _centroids(rows: np.ndarray, langs: np.ndarray, k: int) -> tuple[np.ndarray, list[str]]:
    """Up to ``k`` centroids of each language, and the language of each."""
    found, names = [rows[:0]], []
    for name in sorted(set(langs)):
        own = rows[langs == name]
        own = own[np.lexsort(own.T[:8])]  # an order that does not depend on how rows arrive
        found.append(_cluster(own, k).astype(np.float32))
        names += [name] * len(found[-1])
    return np.vstack(found), names


def _least_by_band(rows: np.ndarray, langs: np.ndarray, bands: np.ndarray, k: int, least_cosine: float) -> np.ndarray:
    """The least cosine for each band of text lengths, from centroids fitted on other texts than they are compared with.

    It lies midway between what nearly all texts reach with their own language and
    what nearly none reaches with the others, which stand for languages unknown.
    """
    half = rows.view(np.uint32).sum(axis=1, dtype=np.uint64) % 2 == 0  # equal texts fall into the same half
    least = np.full(WIDTH_BITS + 1, least_cosine)
    if half.all() or not half.any():
        return least
    known, foreign = np.zeros(len(rows)), np.zeros(len(rows))
    for part in (half, ~half):
        centres, names = _centroids(rows[~part], langs[~part], k)
        near, same = rows[part] @ centres.T, langs[part][:, None] == np.array(names)
        known[part] = near.max(axis=1)
        foreign[part] = np.where(same, 0, near).max(axis=1)
    for band in range(len(least)):
        own = bands == band
        if own.sum() >= BAND_ROWS:
            low, high = np.quantile(known[own], 0.002), np.quantile(foreign[own], 0.95)
            least[band] = max(least_cosine, min(low, (low + high) / 2))
        elif band:
            least[band] = least[band - 1]
    return least


@dataclass
class LanguageModel:
    """Weights of the trigrams, the centroids of every language and the least cosine for each band of text lengths."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least_cosine: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine (0 to 1) and acceptance of each text."""
        lettered = np.array([bool(t and _LETTER.search(t)) for t in texts], dtype=bool)
        langs, scores, accepted = [UNDETERMINED] * len(texts), np.zeros(len(texts)), lettered.copy()
        at = np.flatnonzero(lettered)
        if len(at) and self.languages:
            counts = np.stack([trigram_counts(texts[i]) for i in at]).astype(np.float32)
            near = _unit(np.log1p(counts) * self.idf) @ self.centroids.T
            best = near.argmax(axis=1)
            scores[at] = near.max(axis=1).clip(0, 1)
            accepted[at] = scores[at] >= self.least_cosine[_bands(counts)]
            for i, b in zip(at, best):
                langs[i] = self.languages[b]
        return langs, scores, accepted


def fit_languages(labelled: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang",
                  sample_rows: int = SAMPLE_ROWS, centroids: int = CENTROIDS,
                  least_cosine: float = LEAST_COSINE) -> LanguageModel:
    """Fit a model on a sample of the rows whose text and language are not NULL.

    The sample is chosen by a hash of ``id``, about as many rows for each
    language.  Without a labelled row the model knows no language: every text is
    undetermined, and those with a letter are accepted.
    """
    ship_package(labelled.sparkSession)
    known = labelled.select(F.col(id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        "text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    share = {name: min(1.0, sample_rows / len(sizes) / n) for name, n in sizes.items()}

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                rows = [trigram_counts(t.as_py()).astype(np.float32).tobytes() for t in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(rows, pa.binary())], names=["lang", "counts"])

    empty = np.zeros((0, 1 << WIDTH_BITS), dtype=np.float32)
    if not sizes:
        return LanguageModel(empty.sum(axis=0), empty, [], np.full(WIDTH_BITS + 1, least_cosine))
    limit = F.coalesce(*[F.when(F.col("lang") == name, F.lit(s)) for name, s in share.items()])
    drawn = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < limit * 1_000_003)
    sample = drawn.select("lang", "text").mapInArrow(vectors, "lang string, counts binary").toPandas()
    counts = np.stack([np.frombuffer(c, dtype=np.float32) for c in sample["counts"]]) if len(sample) else empty
    idf = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
    rows, langs = _unit(np.log1p(counts) * idf), sample["lang"].to_numpy()
    return LanguageModel(idf, *_centroids(rows, langs, centroids),
                         _least_by_band(rows, langs, _bands(counts), centroids, least_cosine))


def identify_languages(df: DataFrame, model: LanguageModel, text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """The columns ``keep`` of ``df`` with ``lang_pred``, ``lang_score`` and ``lang_accepted`` of each whole text.

    ``lang_pred`` is ``und`` where the text is NULL or has no letter; such rows
    are not accepted.  Kept columns with the names of added ones are replaced.
    """
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)
    added = {"lang_pred": "string", "lang_score": "double", "lang_accepted": "boolean"}

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                langs, scores, accepted = shared.value.predict(part.column(0).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(1), pa.array(langs, pa.string()), pa.array(scores), pa.array(accepted)],
                    names=["row", *added])

    rows = df.select(F.col(text).alias("text"), F.struct(*keep, F.lit(0).alias("_")).alias("row"))
    schema = ", ".join([f"row {rows.schema['row'].dataType.simpleString()}", *(f"{c} {kind}" for c, kind in added.items())])
    return rows.mapInArrow(predicted, schema).select(*[f"row.`{c}`" for c in keep if c not in added], *added)


def hash_fold(id: Column, folds: int) -> Column:
    """A fixed fold from 0 to ``folds - 1`` for each identifier: CRC-32 of its text, modulo ``folds``."""
    return F.crc32(id.cast("string")) % folds
