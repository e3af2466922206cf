"""Toxicity by subword embeddings.

A word is the bag of its character n-grams.  The n-grams' vectors are averaged and
go into a linear softmax over the two labels; vectors and softmax are trained
jointly.  A misspelling or an ending never seen before still shares most of its
n-grams with a word that was.

Toxic texts are mostly harmless words around a few toxic ones, and an average over
the whole text would drown those.  So every word is judged by itself, the most
toxic word speaks for the text, and a final logistic curve, fitted on texts that
the vectors were not trained on, turns its margin into a score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from linkgraph.llm.labels import labelled_sample
from linkgraph.sources.shipping import ship_package

#: Most labelled rows that the model is fitted on.
SAMPLE_ROWS = 6000
SLOTS = 1 << 17
DIMENSIONS = 8
GRAMS = (3, 4, 5)
EPOCHS = 60
#: Words in fewer texts than this say little about their label and are not trained on.
LEAST_TEXTS = 3
REMEMBERED = 400_000
#: Longer runs of letters are judged in pieces of this length.
LONGEST_WORD = 40
_WORDS = re.compile(r"[^\W\d_]{1,%d}" % LONGEST_WORD)


def words_of(text: str | None) -> set[str]:
    """The distinct words of a whole text in lower case."""
    return set(_WORDS.findall((text or "").lower()))


def subwords(word: str) -> list[int]:
    """Slots of a word's character n-grams and of the word itself."""
    marked = f"<{word}>"
    grams = {marked, *(marked[i:i + n] for n in GRAMS for i in range(len(marked) - n + 1))}
    return [xxh32_intdigest(g) % SLOTS for g in sorted(grams)]


@dataclass
class ToxicityModel:
    """``weight`` is each slot's vector times the softmax: what it adds to the margin of label 1 over label 0."""

    weight: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0
    _known: dict[str, float] = field(default_factory=dict)

    def margin(self, text: str | None) -> float:
        """The margin of the most toxic word, that of no evidence if there is none."""
        most = self.bias
        for word in words_of(text):
            found = self._known.get(word)
            if found is None:
                if len(self._known) >= REMEMBERED:
                    self._known.clear()
                found = self._known[word] = float(self.weight[subwords(word)].mean()) + self.bias
            if found > most:
                most = found
        return most

    def score(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -50, 50)))


def train_subwords(words: list[str], toxic: np.ndarray, clean: np.ndarray, epochs: int = EPOCHS,
                   seed: int = 0) -> ToxicityModel:
    """Fit vectors and softmax on words that occur in so many ``toxic`` and ``clean`` texts (Adam, whole batches)."""
    bags = [subwords(w) for w in words]
    sizes = np.array([len(b) for b in bags])
    slots, owner = np.concatenate(bags), np.repeat(np.arange(len(bags)), sizes)
    used, slots = np.unique(slots, return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    rng = np.random.default_rng(seed)
    # The last rows hold the softmax: one column of weights for each label, then the biases.
    vectors = rng.normal(0, 0.1, (len(used), DIMENSIONS))
    softmax, bias = rng.normal(0, 0.5, (DIMENSIONS, 2)), np.zeros(2)
    state = [(np.zeros_like(p), np.zeros_like(p)) for p in (vectors, softmax, bias)]
    total = toxic.sum() + clean.sum()
    for epoch in range(1, epochs + 1):
        mean = np.add.reduceat(vectors[slots], starts, axis=0) / sizes[:, None]
        logits = mean @ softmax + bias
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        error = chance * (toxic + clean)[:, None] - np.stack([clean, toxic], axis=1)
        back = (error @ softmax.T) / sizes[:, None]
        slopes = np.stack([np.bincount(slots, back[owner, d], minlength=len(used)) for d in range(DIMENSIONS)], axis=1)
        for value, slope, (first, second) in zip((vectors, softmax, bias), (slopes, mean.T @ error, error.sum(axis=0)), state):
            slope = slope / total
            first += 0.1 * (slope - first)
            second += 0.01 * (slope**2 - second)
            value -= 0.1 * (first / (1 - 0.9**epoch)) / (np.sqrt(second / (1 - 0.99**epoch)) + 1e-7)
    weight = np.zeros(SLOTS, dtype=np.float32)
    weight[used] = vectors @ (softmax[:, 1] - softmax[:, 0])
    return ToxicityModel(weight, float(bias[1] - bias[0]))


def _fit_curve(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve, by damped Newton steps on standardised margins."""
    centre, spread = margins.mean(), margins.std() + 1e-9
    x = np.stack([(margins - centre) / spread, np.ones(len(margins))], axis=1)
    curve = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ curve, -50, 50)))
        second = (x * (chance * (1 - chance))[:, None]).T @ x + 0.01 * np.eye(2)
        curve += np.clip(np.linalg.solve(second, x.T @ (labels - chance) - 0.01 * curve), -2, 2)
    slope = max(curve[0], 0.0) / spread
    return float(slope), float(curve[1] - slope * centre)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """A model fitted on a sample of labelled documents; without one of each label, every text scores 0.5."""
    ship_package(docs.sparkSession)

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(words_of(t.as_py())) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string())), batch.column(1)], names=["words", "y"])

    sample = labelled_sample(docs, labels, label, sample_rows)
    for_curve = F.pmod(F.xxhash64("text"), F.lit(3)) == 0
    counts = (sample.where(~for_curve).mapInArrow(distinct_words, "words array<string>, y int")
              .select(F.explode("words").alias("word"), "y").groupBy("word")
              .agg(F.sum("y").alias("toxic"), F.sum(1 - F.col("y")).alias("clean"))
              .where(F.col("toxic") + F.col("clean") >= LEAST_TEXTS).toPandas().sort_values("word"))
    if counts["toxic"].sum() == 0 or counts["clean"].sum() == 0:
        return ToxicityModel(np.zeros(SLOTS, dtype=np.float32), 0.0)
    model = train_subwords(counts["word"].tolist(), counts["toxic"].to_numpy(float), counts["clean"].to_numpy(float))
    margins = _margins(sample.where(for_curve), model, "y").toPandas().sort_values(["margin", "y"])
    if margins["y"].nunique() == 2:
        model.slope, model.shift = _fit_curve(margins["margin"].to_numpy(), margins["y"].to_numpy(float))
    return model


def _margins(df: DataFrame, model: ToxicityModel, id: str, text: str = "text") -> DataFrame:
    shared = df.sparkSession.sparkContext.broadcast(model)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = np.array([shared.value.margin(t.as_py()) for t in batch.column(0)], dtype=float)
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(margins), pa.array(shared.value.score(margins))], names=[id, "margin", "score"])

    return df.select(F.col(text).alias("_text"), F.col(id)).mapInArrow(
        judged, f"{id} {df.schema[id].dataType.simpleString()}, margin double, score double")


def score_toxicity(df: DataFrame, model: ToxicityModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, score)``: how likely each whole text is toxic.  NULL and wordless texts carry no evidence."""
    ship_package(df.sparkSession)
    return _margins(df, model, id, text).select(id, "score")
