"""Byte-level BPE by a sentencepiece model that is made from a rank file.

A rank file lists byte strings in the order in which they were merged. Each becomes a
piece, spelled with one letter for each byte and scored by its negative rank, so that
sentencepiece merges in the same order. Texts are split by the vocabulary's pattern,
and each distinct part is encoded once per process.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from pulseboard.llm import spans
from pulseboard.llm.word_tokens import byte_letters

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Parts kept at once in a process, about 300 bytes each.
CACHED_PARTS = 500_000
#: A private-use character: no byte is spelled with it.
UNKNOWN = "\ue000"


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file by rank."""
    with open(path, "rb") as file:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, file)}
    return [ranks[i] for i in range(len(ranks))]


def serialized_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model with the tokens as pieces 1 and up."""
    model, letters = sentencepiece_model_pb2.ModelProto(), byte_letters()
    model.pieces.add(piece=UNKNOWN, score=0, type=sentencepiece_model_pb2.ModelProto.SentencePiece.UNKNOWN)
    for rank, token in enumerate(tokens):
        model.pieces.add(piece="".join(letters[b] for b in token), score=-rank)
    model.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.BPE
    model.trainer_spec.unk_piece = UNKNOWN
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class ByteCodec:
    def __init__(self, path: str, pattern: str = PATTERN):
        self.tokens = read_ranks(path)
        self.pieces = SentencePieceProcessor(model_proto=serialized_model(self.tokens))
        self.letters = {i: c for i, c in enumerate(byte_letters())}
        self.split = regex.compile(pattern).findall
        self.known: dict[str, tuple[str, bytes]] = {}

    def encode_parts(self, parts: list[str]) -> list[list[int]]:
        """The ids of texts of which the pattern leaves each in one piece."""
        spelled = [part.encode().decode("latin-1").translate(self.letters) for part in parts]
        return [[i - 1 for i in ids] for ids in self.pieces.encode(spelled, num_threads=1)]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def encode(self, text: str) -> list[int]:
        return [i for ids in self.encode_parts(self.split(text)) for i in ids]

    def round_trip(self, text: str) -> tuple[str, bytes]:
        """The text's ids joined by commas, and the bytes that these decode to."""
        parts = self.split(text)
        if len(self.known) > CACHED_PARTS:
            self.known.clear()
        new = [*set(parts).difference(self.known)]
        for part, ids in zip(new, self.encode_parts(new), strict=True):
            self.known[part] = ",".join(map(str, ids)), self.decode(ids)
        if not parts:
            return "", b""
        ids, decoded = zip(*map(self.known.__getitem__, parts), strict=True)
        return ",".join(ids), b"".join(decoded)


@cache
def byte_codec(path: str) -> ByteCodec:
    return ByteCodec(path)


def encoded(documents: DataFrame, rank_file: str, with_ids: bool = False) -> DataFrame:
    """doc_id, n_tokens, and SHA-256 digests of the ids (decimal, joined by commas) and of the decoded bytes.

    With `with_ids` also ids, an array. A null text is an empty one: no ids."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = byte_codec(rank_file)
        for batch in spans.slices(batches):
            found = [codec.round_trip(x) for x in pc.fill_null(batch.column("text"), "").to_pylist()]
            columns = {"doc_id": batch.column("doc_id"), "n_tokens": pa.array([ids.count(",") + 1 if ids else 0 for ids, _ in found], pa.int64())}
            columns |= {"ids_sha256": pa.array([hashlib.sha256(ids.encode()).hexdigest() for ids, _ in found], pa.string())}
            columns |= {"decoded_sha256": pa.array([hashlib.sha256(text).hexdigest() for _, text in found], pa.string())}
            if with_ids:
                columns["ids"] = pa.array([[int(i) for i in ids.split(",")] if ids else [] for ids, _ in found], pa.list_(pa.int32()))
            yield pa.record_batch(columns)

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return documents.select("doc_id", "text").mapInArrow(digests, schema)
