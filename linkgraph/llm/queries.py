"""Jobs that apply the operators to a folder of tables: each takes ``(spark, source_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.llm import (
    byte_bpe,
    exact_dedup,
    language_id,
    mixing,
    personal_data,
    quality,
    quality_rules,
    secret_scan,
    simhash,
    token_alignment,
    toxicity,
    vector_dedup,
    whitening,
)
from linkgraph.llm.spans import digest_columns
from linkgraph.sources.scratch import ScratchTables
from linkgraph.sources.tables import table_path

RANKS, BPE_JSON, PIECES = "byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"


def _read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, table))


def ranks_path() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; ``held_out`` marks the rest."""
    docs = _read(spark, source_dir, "documents")
    held_out = language_id.hash_fold(F.col("doc_id"), 3) == 1
    model = language_id.fit_languages(docs.where(~held_out))
    return language_id.identify_languages(docs, model, keep=("doc_id",)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_accepted")


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and digests of every document's token ids and of the bytes they decode to."""
    return byte_bpe.digest_tokens(_read(spark, source_dir, "documents"), ranks_path())


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document the equal one that stays: that with the largest ``doc_id``."""
    docs = _read(spark, source_dir, "documents").select("doc_id", "text")
    return exact_dedup.mark_exact_duplicates(docs, keep="largest").select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words a mix by source weight takes of every document."""
    return mixing.mix_documents(_read(spark, source_dir, "documents"))


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.simhash_groups(_read(spark, source_dir, "documents"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels; ``held_out`` marks the rest."""
    docs, labels = _read(spark, source_dir, "documents"), _read(spark, source_dir, "labels")
    held_out = language_id.hash_fold(F.col("doc_id"), 5) == 0
    trees = quality.fit_quality(docs, labels.where(~held_out))
    return quality.score_quality(docs, trees).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; ``held_out`` marks the rest."""
    docs, labels = _read(spark, source_dir, "documents"), _read(spark, source_dir, "labels")
    held_out = language_id.hash_fold(F.col("doc_id"), 5) == 0
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: counts, a digest and the spans."""
    found = secret_scan.find_secrets(_read(spark, source_dir, "documents"))
    return found.select("doc_id", *[c.alias(name) for name, c in digest_columns("spans", secret_scan.KINDS, True).items()])


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest and the spans."""
    found = personal_data.find_personal_data(_read(spark, source_dir, "documents"))
    return found.select("doc_id", *[c.alias(name) for name, c in digest_columns("spans", personal_data.KINDS, False).items()])


def vector_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return vector_dedup.vector_groups(_read(spark, source_dir, "embeddings"))


def document_alignments(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document, and how common those matches are."""
    folder = os.environ["TOKENIZER_DIR"]
    tokenizers = token_alignment.TokenizerPair.read(os.path.join(folder, BPE_JSON), os.path.join(folder, PIECES))
    return token_alignment.score_alignments(_read(spark, source_dir, "documents"), tokenizers)


def whitened_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding on the axes of largest variance, a row for each, scaled to variance one."""
    vectors = _read(spark, source_dir, "embeddings")
    model = whitening.fit_whitening(vectors)
    whitened = ScratchTables(spark, "whitening").save(whitening.whiten(vectors, model))
    error = whitening.identity_error(whitened, len(model.explained))
    explained = F.array(*map(F.lit, model.explained)).cast("array<double>")
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("_at", "whitened")).select(
        "vec_id", (F.col("_at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened", F.get(explained, F.col("_at")).alias("explained"),
        F.lit(error).alias("identity_error"))


def document_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the quality rules measured in every document, the rules that failed, and the verdict of two policies."""
    ledger = ScratchTables(spark, "rules").save(quality_rules.rule_ledger(_read(spark, source_dir, "documents")))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~quality_rules.passes("base")).alias("base_failed"), quality_rules.passes("prose-1").alias("kept"), "failed")
