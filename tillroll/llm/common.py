"""Shared pieces: keyed document rows, intermediate tables, and texts as byte arrays."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK = 1 << 16  # bytes of text handled at once: the arrays made from them stay in the CPU's cache
NO_ID = (1 << 63) - 1
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_stored: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_table = np.random.default_rng(20240229)
SYMBOL = _table.integers(1 << 62, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def keyed(docs: DataFrame, *more: Column) -> DataFrame:
    """Rows (doc, text_key, text) of documents, and more columns if named.

    doc is doc_id, with null after all others; text_key tells rows apart that repeat an id with
    another text.  Rows equal in both get equal results.  A null text is empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.xxhash64(text).alias("text_key"), text.alias("text"), *more
    )


def original_id() -> Column:
    return F.when(F.col("doc") != NO_ID, F.col("doc")).alias("doc_id")


def stored(df: DataFrame) -> DataFrame:
    """df as a table in the folder that spark.checkpoint.dir names, which all executors share.

    A lost executor then costs a new read, not a new computation, and the shuffle files behind
    the table can go.  Without that setting (a local session) the context's checkpoint folder serves.
    """
    spark = df.sparkSession
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    path = f"{root.rstrip('/')}/llm-{uuid.uuid4().hex}"
    before = spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _stored[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Deletes the files of tables that `stored` made, once what was made from them is stored itself."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(_stored.pop(table))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def raw_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column without nulls, and where each text starts, with the end."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def chunks(offsets: np.ndarray, size: int = CHUNK) -> Iterator[tuple[int, int]]:
    """Stretches of whole texts with about `size` bytes; a longer text is a stretch by itself."""
    low, n = 0, len(offsets) - 1
    while low < n:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
        yield low, min(high, n)
        low = high


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE ** i and BASE ** -i modulo 2 ** 64 for i below n at least."""
    have = len(_powers[0])
    if have < n:
        n = max(n, 2 * have)
        for k, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            out = np.full(n, base, np.uint64)
            out[0] = 1
            _powers[k] = np.cumprod(out, dtype=np.uint64)
    return _powers[0], _powers[1]


def words(raw: np.ndarray, bounds: np.ndarray, space: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit id of each word in the texts, and the texts' bounds counted in words.

    A word is a run of bytes that `space` doesn't mark; it never reaches over the end of a text.
    """
    n = len(raw)
    inside = np.zeros(n + 2, bool)
    np.logical_not(space[raw], out=inside[1:-1])
    edge = inside[1:] != inside[:-1]
    cut = bounds[1:-1]
    cut = cut[(cut > 0) & (cut < n)]
    cut = np.unique(cut[inside[cut] & inside[cut + 1]])
    at = np.flatnonzero(edge)
    if len(cut):
        at = np.sort(np.concatenate([at, cut, cut]))
    start, end = at[::2], at[1::2]
    up, down = powers(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(SYMBOL[raw] * up[:n], dtype=np.uint64, out=total[1:])
    ids = (total[end] - total[start]) * down[start]
    ids ^= ids >> np.uint64(32)
    ids *= np.uint64(0xD6E8FEB86659FD93)
    ids ^= ids >> np.uint64(32)
    return start, end, ids, np.searchsorted(start, bounds)


def column(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow column; a row of a two-dimensional array becomes one binary value."""
    if values.ndim == 2:
        width = values.shape[1] * values.itemsize
        return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(values), [None, pa.py_buffer(values.tobytes())]).cast(kind)
    return pa.array(values, kind)


def columns(parts: list[dict[str, np.ndarray]], schema: pa.Schema) -> pa.RecordBatch:
    """One batch from arrays gathered chunk by chunk."""
    if not parts:
        return pa.RecordBatch.from_pylist([], schema)
    return pa.RecordBatch.from_arrays([column(np.concatenate([p[f.name] for p in parts]), f.type) for f in schema], schema=schema)
