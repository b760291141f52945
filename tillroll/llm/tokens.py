"""Byte-level BPE encoding and decoding with a local file of ranks."""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import chunks, raw_texts, table

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORDS = regex.compile(SPLIT)
RANKS = "byte_bpe_50k.tiktoken"
# No match of the split pattern reaches over the place between a character that isn't white space and
# one white space character that has no other beside it.
SAFE = regex.compile(r"(?<=\S)(?=\s\S)")
PIECE = 1 << 16
PART = 1 << 20
ENCODED_SQL = "doc_id long, ids array<int>, decoded binary"


@cache
def encoding(ranks: bytes) -> tiktoken.Encoding:
    lines = (line.split() for line in ranks.splitlines() if line.strip())
    return tiktoken.Encoding("local", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in lines}, special_tokens={})


def pieces(text: str, size: int = PIECE) -> Iterator[str]:
    """The text in pieces of about `size` characters whose encodings join to that of the text."""
    start = 0
    while len(text) - start > size:
        cut = SAFE.search(text, start + size)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def token_ids(bpe: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of a text.  A long stretch without a safe place is split here, where the library's own matching may run out of stack."""
    found = [np.zeros(0, np.int32)]
    for piece in pieces(text):
        if len(piece) <= 4 * PIECE:
            found.append(np.array(bpe.encode_ordinary(piece), np.int32))
        else:
            found += [np.array(bpe._encode_single_piece(match[0]), np.int32) for match in WORDS.finditer(piece)]
    return np.concatenate(found)


def in_parts(batches: Iterator[pa.RecordBatch], ranks: bytes) -> Iterator[tuple[pa.Array, list[np.ndarray], list[bytes]]]:
    """Document ids, token ids and decoded bytes of about a megabyte of text at a time."""
    bpe = encoding(ranks)
    for batch in batches:
        _, offsets = raw_texts(batch["text"])
        for low, high in chunks(offsets, PART):
            ids = [token_ids(bpe, text.as_py()) for text in batch["text"].slice(low, high - low)]
            yield batch["doc_id"].slice(low, high - low), ids, [bpe.decode_bytes(i.tolist()) for i in ids]


def texts_to_encode(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def encode_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Token ids of each text, and the bytes they decode to.

    docs: doc_id, text; ranks: content of a rank file, some hundred kB.  Returns doc_id, ids and
    decoded, a row for each row.  A null text is empty and has no ids.  Text that looks like a special
    token is plain text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_id, ids, decoded in in_parts(batches, shared.value):
            ends = np.cumsum([0, *map(len, ids)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([doc_id, lists, pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])

    return texts_to_encode(docs).mapInArrow(encode, ENCODED_SQL)


def digest_tokens(docs: DataFrame, ranks: bytes) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 (ids as little-endian 32-bit numbers) and decoded_sha256 of what `encode_texts` gives."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_id, ids, decoded in in_parts(batches, shared.value):
            of_ids = [hashlib.sha256(i.astype("<u4").tobytes()).hexdigest() for i in ids]
            columns = [doc_id, pa.array(map(len, ids), pa.int64()), pa.array(of_ids), pa.array([hashlib.sha256(d).hexdigest() for d in decoded])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return texts_to_encode(docs).mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def read_ranks(spark: SparkSession, folder: str | None = None, name: str = RANKS) -> bytes:
    """The rank file, read once on the driver; folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def documents_encoded(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes that they decode to."""
    return digest_tokens(table(spark, folder, "documents"), read_ranks(spark))
