"""Byte-level BPE with a SentencePiece model made directly from a vocabulary of ranked byte strings.

Every byte becomes one character of its own, every vocabulary entry a piece whose score is its
negative rank, and text is taken as it stands, so SentencePiece merges exactly what the ranks say.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2

from ledgerspark.llm.common import lists, map_rows

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How text is cut before merging; no token crosses a cut.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A worker remembers the tokens of so many different cuts.
REMEMBERED = 400_000

_AS_CHARACTER = {i: chr(0x100 + i) for i in range(256)}


def read_ranks(path: str) -> list[bytes]:
    """The vocabulary of a rank file (base64 entry and rank on each line), in rank order."""
    with open(path, "rb") as file:
        entries = [line.split() for line in file if line.strip()]
    return [base64.b64decode(entry) for entry, _ in sorted(entries, key=lambda x: int(x[1]))]


def piece_model(vocabulary: list[bytes]) -> bytes:
    """The vocabulary as a serialised SentencePiece BPE model; a piece's id is its rank."""
    model = sentencepiece_model_pb2.ModelProto()
    for rank, entry in enumerate(vocabulary):
        model.pieces.add(piece=entry.decode("latin-1").translate(_AS_CHARACTER), score=-float(rank))
    model.pieces.add(piece="<unk>", score=0.0, type=sentencepiece_model_pb2.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class Encoder:
    """Encodes cuts of text, each distinct one once for as long as it is remembered."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.cut = regex.compile(PATTERN).findall
        self.ids: dict[str, list[int]] = {}

    def encode(self, text: str | None) -> Iterator[list[int]]:
        """The ids of each cut of the text, in order; none for a null or empty text."""
        cuts = self.cut(text or "")
        new = list(set(cuts).difference(self.ids))
        if len(self.ids) > REMEMBERED and new:
            self.ids.clear()
            new = list(set(cuts))
        if new:
            bytewise = [x.encode().decode("latin-1").translate(_AS_CHARACTER) for x in new]
            self.ids.update(zip(new, self.pieces.encode(bytewise, num_threads=1)))
        return map(self.ids.__getitem__, cuts)


def decode_ids(vocabulary: list[bytes], ids) -> bytes:
    """The bytes that the ids stand for."""
    return b"".join(map(vocabulary.__getitem__, ids))


def _shared(spark: SparkSession, ranks_path: str | None):
    vocabulary = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return spark.sparkContext.broadcast((vocabulary, piece_model(vocabulary)))


def encode_texts(documents: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Token ids of every whole text: ``doc_id``, ``n_tokens`` and ``ids``.

    ``ranks_path`` is a rank file that the driver can open; by default the 50k vocabulary in the folder
    that ``TOKENIZER_DIR`` names. A null or empty text has no ids. Repeated rows each keep their row,
    other columns are not read, and an empty table gives an empty result.
    """
    shared = _shared(documents.sparkSession, ranks_path)
    encoder: list[Encoder] = []

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if not encoder:
            encoder.append(Encoder(shared.value[1]))
        ids = [np.fromiter(chain.from_iterable(encoder[0].encode(x)), np.int32) for x in batch.column("text").to_pylist()]
        counts = pa.array([len(x) for x in ids], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), counts, lists(ids, np.int32)], names=["doc_id", "n_tokens", "ids"]
        )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_rows(documents.select("doc_id", "text"), convert, f"doc_id {kind}, n_tokens long, ids array<int>")


def decode_texts(tokens: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """The texts of token ids: ``doc_id`` and ``text`` for each row of ``doc_id`` and ``ids`` (null: empty)."""
    shared = _shared(tokens.sparkSession, ranks_path)

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts = [decode_ids(shared.value[0], ids or ()).decode(errors="replace") for ids in batch.column("ids").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return map_rows(tokens.select("doc_id", "ids"), convert, f"doc_id {kind}, text string")


def round_trip_digests(documents: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Encode every whole text, decode the ids again, and return digests of both.

    ``ids_sha256`` is taken from the decimal ids joined by single spaces, ``decoded_sha256`` from the
    decoded bytes; ids themselves don't leave the task. Odd rows are treated as in ``encode_texts``.
    """
    shared = _shared(documents.sparkSession, ranks_path)
    encoder: list[Encoder] = []

    def digest(text: str | None) -> tuple[int, str, str]:
        ids = list(chain.from_iterable(encoder[0].encode(text)))
        listed = str(ids)[1:-1].replace(",", "").encode()
        decoded = decode_ids(shared.value[0], ids)
        return len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(decoded).hexdigest()

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if not encoder:
            encoder.append(Encoder(shared.value[1]))
        counts, ids, decoded = zip(*map(digest, batch.column("text").to_pylist()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids), pa.array(decoded)],
            names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_rows(
        documents.select("doc_id", "text"),
        convert,
        f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string",
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    return round_trip_digests(spark.read.parquet(f"{folder}/documents.parquet"))
