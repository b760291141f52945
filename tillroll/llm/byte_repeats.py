"""Removal of long byte strings that occur more than once, by refining buckets of suffixes.

All positions begin in buckets of equal 8-byte strings.  Buckets are refined by the bucket found some
bytes later, and each refinement serves the next, so few steps name all strings of the wanted length.
Positions that are alone in a bucket leave early.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.llm.common import discard, keyed, raw_texts, stored, table
from tillroll.llm.repeats import Symbols, covered, each_window, find_runs, listed, sift, with_spans
from tillroll.llm.windows import refine

GRAM = 8
WINDOW_ROWS = pa.schema([("string", pa.int64()), ("doc", pa.int64()), ("text_key", pa.int64()), ("start", pa.int32()), ("settled", pa.bool_()), ("file", pa.int64())])
WINDOW_ROWS_SQL = "string long, doc long, text_key long, start int, settled boolean, file long"
RESULT = pa.schema([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("kept", pa.binary())])
RESULT_SQL = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def first_buckets(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, int, np.ndarray]:
    """The bucket of an 8-byte string is the string itself, read as a number."""
    padded = np.concatenate([raw, np.zeros(GRAM, np.uint8)])
    return np.ndarray((len(raw),), "<u8", padded.data, 0, (1,)), GRAM, bounds


def repeats(docs: DataFrame, symbols: Symbols, length: int, gram: int, earlier_only: bool) -> DataFrame:
    """Spans (doc, text_key, start, windows) whose strings of `length` symbols occur anywhere else, or in a document with a smaller id."""
    sifted = sift(find_runs(docs, symbols, length, gram), earlier_only)

    def name(buckets: np.ndarray, have: int, at: np.ndarray) -> dict[str, np.ndarray]:
        return {"string": refine(buckets, have, length)[at].view(np.int64)}

    rows = stored(each_window(docs, sifted.where("mixed"), symbols, WINDOW_ROWS, WINDOW_ROWS_SQL, name))
    again = rows.groupBy("file", "string").agg(F.count("*").alias("n"), F.min("doc").alias("first")).where("n > 1")
    single = rows.where("not settled").join(again.hint("shuffle_hash"), ["file", "string"])
    single = single.where("first < doc" if earlier_only else "true").withColumn("windows", F.lit(1))
    spans = ["doc", "text_key", "start", "windows", F.lit(True).alias("settled"), F.lit(0).cast("long").alias("file")]
    found = stored(sifted.where("settled").select(*spans).unionByName(single.select(*spans)))
    discard(sifted, rows)
    return found


def remove_repeated_bytes(docs: DataFrame, length: int = 400, gram: int = 256, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Each document without the bytes of strings of `length` bytes that also start elsewhere.

    Returns row (a struct of the columns named in carry), n_bytes, n_removed, n_spans (removed runs),
    kept_sha256 and kept (bytes; a cut may fall inside a character).  All strings are judged on the input, so no copy survives
    because another was removed.  Texts that are null, empty or shorter than `length` stay whole.
    A row that stands twice in the input is a copy of itself.  Extra columns are ignored.
    gram only steers the work: strings that share no `gram` bytes are never compared.
    """
    docs = keyed(docs, F.struct(*carry).alias("row"))
    schema = StructType([docs.schema["row"], *StructType.fromDDL(RESULT_SQL)])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = raw_texts(batch["text"])
            own, spans = listed(batch)
            rows = []
            for i in range(len(batch)):
                text, mine = raw[offsets[i] : offsets[i + 1]], slice(own[i], own[i + 1])
                kept, removed, runs = text.tobytes(), 0, 0
                if own[i + 1] > own[i]:
                    gone = covered(len(text), spans["start"][mine], spans["windows"][mine], length)
                    kept, removed = text[~gone].tobytes(), int(gone.sum())
                    runs = int(gone[0]) + int((gone[1:] > gone[:-1]).sum())
                rows.append((len(text), removed, runs, hashlib.sha256(kept).hexdigest(), kept))
            values = list(zip(*rows)) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([batch["row"], *(pa.array(v, f.type) for v, f in zip(values, RESULT))], ["row", *RESULT.names])

    return with_spans(docs, repeats(docs.drop("row"), first_buckets, length, gram, earlier_only=False), "left").mapInArrow(cut, schema)


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 400-byte strings found elsewhere, as digests."""
    return remove_repeated_bytes(table(spark, folder, "documents")).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
