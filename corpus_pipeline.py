"""Prepare a corpus: identify languages, remove copies, mix sources and tokenise.

Each stage takes ``(spark, docs, source_dir)`` and returns the documents that the
next one works on; the last returns their tokens.  :func:`run` writes every
stage's result to the shared folder, so a lost executor never costs more than
one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.llm import byte_bpe, exact_dedup, language_id, mixing, simhash
from linkgraph.llm.queries import ranks_path
from linkgraph.sources.scratch import ScratchTables
from linkgraph.sources.tables import table_path


def known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents in a known language, with ``lang`` as identified."""
    model = language_id.fit_languages(docs)
    return (language_id.identify_languages(docs, model, keep=tuple(docs.columns))
            .where("lang_accepted").withColumn("lang", F.col("lang_pred")).select(*docs.columns))


def distinct_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.mark_exact_duplicates(docs).where("kept").select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group linked by close fingerprints: that with the smallest ``doc_id``, if any has one."""
    return simhash.drop_near_copies(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents, whole or in part, as often as the blocks drawn by source weight hold them; ``n_chars``, if present, follows."""
    mixed = mixing.mixed_documents(docs)
    return mixed.withColumn("n_chars", F.least("n_chars", F.length("text").cast("long"))) if "n_chars" in docs.columns else mixed


def tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """``doc_id``, token ids and the bytes they decode to, for every document."""
    return byte_bpe.encode_texts(docs, ranks_path())


STAGES = [
    ("language identification", known_languages),
    ("exact duplicates", distinct_texts),
    ("near duplicates", without_near_copies),
    ("source mix", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the stages in turn to the table ``documents`` and return the last one's result."""
    scratch = ScratchTables(spark, "corpus")
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, source_dir))
    return docs
