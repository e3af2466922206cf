"""Byte-level BPE encoding and decoding with a given vocabulary.

The vocabulary of ranks is written as a sentencepiece BPE model: each byte
becomes one printable character, each token one piece scored by its negative
rank, and no normalisation takes place.  Sentencepiece then merges the best
scored neighbours first, which is the order of the ranks.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as proto

from linkgraph.sources.shipping import ship_package

#: How texts are cut into pre-tokens; merges never cross these cuts.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pre-tokens whose encoding a task remembers, and the longest that it does.
REMEMBERED, REMEMBERED_CHARS = 400_000, 64


def byte_characters() -> list[str]:
    """A printable character for each byte: itself where Latin-1 prints it, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return [chr(b) if b in printable else chr(256 + others.index(b)) for b in range(256)]


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file on this machine (a base64 token and its rank on each line), in order of rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return [ranks[n] for n in range(len(ranks))]


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece model whose piece ``i + 1`` is token ``i``."""
    letters = byte_characters()
    model = proto.ModelProto()
    model.trainer_spec.model_type = proto.TrainerSpec.BPE
    model.trainer_spec.unk_id = 0
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    model.pieces.add(piece="<unk>", score=0.0, type=proto.ModelProto.SentencePiece.UNKNOWN)
    for rank, token in enumerate(tokens):
        model.pieces.add(piece="".join(letters[b] for b in token), score=-float(rank))
    return model.SerializeToString()


@dataclass
class ByteBPE:
    """Encodes and decodes texts; built anew in each task from the shared vocabulary."""

    tokens: list[bytes]
    model: bytes

    def __post_init__(self):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        self._whole = {token: np.array([rank], dtype="<u4").tobytes() for rank, token in enumerate(self.tokens)}
        self._letters = dict(enumerate(byte_characters()))
        self._split = regex.compile(SPLIT)
        self._known: dict[str, bytes] = {}

    def _encode_piece(self, piece: str) -> bytes:
        raw = piece.encode()
        ids = self._whole.get(raw)
        if ids is None:
            mapped = raw.decode("latin-1").translate(self._letters)
            ids = (np.array(self._processor.encode(mapped), dtype="<u4") - np.uint32(1)).tobytes()
        if len(piece) <= REMEMBERED_CHARS:
            if len(self._known) >= REMEMBERED:
                self._known.clear()
            self._known[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit integers."""
        known, encode = self._known.get, self._encode_piece
        return b"".join([known(piece) or encode(piece) for piece in self._split.findall(text)])

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the tokens stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def encode_texts(df: DataFrame, ranks_path: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, token_ids, decoded)``: each text's token ids and the bytes they decode to.

    ``token_ids`` holds little-endian unsigned 32-bit integers.  A NULL or empty
    text has no ids.  Every row gives one row; other columns are left out.
    """
    def coded(bpe: ByteBPE, value: str | None) -> tuple[bytes, bytes]:
        ids = bpe.encode(value or "")
        return ids, bpe.decode(ids)

    return _map_texts(df, ranks_path, id, text, "token_ids binary, decoded binary", coded)


def digest_tokens(df: DataFrame, ranks_path: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, n_tokens, ids_sha256, decoded_sha256)``: as :func:`encode_texts`, keeping only digests."""
    def digests(bpe: ByteBPE, value: str | None) -> tuple[int, str, str]:
        ids = bpe.encode(value or "")
        return len(ids) // 4, sha256(ids).hexdigest(), sha256(bpe.decode(ids)).hexdigest()

    return _map_texts(df, ranks_path, id, text, "n_tokens long, ids_sha256 string, decoded_sha256 string", digests)


def _map_texts(df: DataFrame, ranks_path: str, id: str, text: str, columns: str, result) -> DataFrame:
    spark = df.sparkSession
    ship_package(spark)
    tokens = read_ranks(ranks_path)
    shared = spark.sparkContext.broadcast((tokens, sentencepiece_model(tokens)))
    schema = f"{id} {df.schema[id].dataType.simpleString()}, {columns}"
    names = [c.split()[0] for c in columns.split(", ")]

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBPE(*shared.value)
        for batch in batches:
            for at in range(0, len(batch), 256):  # a few texts at a time, so that results stay small
                part = batch.slice(at, 256)
                rows = [result(bpe, value.as_py()) for value in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(column) for column in zip(*rows))], names=[id, *names])

    return df.select(F.col(id), F.col(text).alias("_text")).mapInArrow(mapped, schema)
