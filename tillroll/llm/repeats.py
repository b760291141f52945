"""Windows of text that occur more than once in a corpus, found without moving the texts.

One pass over the documents condenses all windows to runs (see `windows`).  Runs that are alone in
their file can't repeat and go at once.  A run whose whole text occurs again is settled as it is.
Only where different runs share a file are single windows compared.  All counts are sums or minima
that Spark gathers before it shuffles, so a passage in a third of all documents is no heavy group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import chunks, columns, discard, raw_texts, stored
from tillroll.llm.windows import spread, window_runs

RUNS = pa.schema([
    ("doc", pa.int64()), ("text_key", pa.int64()), ("start", pa.int32()), ("windows", pa.int32()),
    ("file", pa.int64()), ("digest", pa.int64()), ("periodic", pa.bool_()),
])
RUNS_SQL = "doc long, text_key long, start int, windows int, file long, digest long, periodic boolean"
SPANS = "array<struct<start:int,windows:int,settled:boolean,file:bigint>>"
Symbols = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, int, np.ndarray]]


def find_runs(docs: DataFrame, symbols: Symbols, window: int, gram: int) -> DataFrame:
    """Runs of windows of all documents (doc, text_key, text).

    symbols turns bytes and text bounds into (buckets, their length, bounds in symbols).
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = raw_texts(batch["text"])
            doc, key = (batch[c].to_numpy(zero_copy_only=False) for c in ("doc", "text_key"))
            parts = []
            for low, high in chunks(offsets):
                ids, have, bounds = symbols(raw[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
                runs = window_runs(ids, have, bounds, window, gram)
                at = runs["doc"] + low
                parts.append(runs | {"doc": doc[at], "text_key": key[at]})
            yield columns(parts, RUNS)

    return docs.mapInArrow(find, RUNS_SQL)


def sift(runs: DataFrame, earlier_only: bool) -> DataFrame:
    """The runs that repeat (settled) and those whose single windows need a comparison (mixed).

    earlier_only: a run counts as repeated if a document with a smaller id has it; else if it
    occurs anywhere else.  Of equal runs only the first stays mixed, as it stands for the others.
    """
    runs = stored(runs)
    files = (
        runs.groupBy("file")
        .agg(F.count("*").alias("n"), F.min("digest").alias("low"), F.max("digest").alias("high"), F.max("periodic").alias("turns"))
        .where("n > 1 or turns")
        .select("file", ((F.col("low") != F.col("high")) | F.col("turns")).alias("several"))
    )
    # The side with one row for each key is small: a hash table of it spares sorting the other.
    shared = stored(runs.join(files.hint("shuffle_hash"), "file").drop("periodic"))
    discard(runs)
    place = F.col("doc") if earlier_only else F.xxhash64("doc", "text_key", "start")
    first = shared.groupBy("file", "digest").agg(F.count("*").alias("copies"), F.min(place).alias("first"))
    settled = F.col("first") < F.col("doc") if earlier_only else F.col("copies") > 1
    stands = F.col("first") == place
    found = stored(
        shared.join(first.hint("shuffle_hash"), ["file", "digest"])
        .select("doc", "text_key", "start", "windows", "file", settled.alias("settled"), (F.col("several") & stands).alias("mixed"))
        .where("settled or mixed")
    )
    discard(shared)
    return found


def with_spans(docs: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Documents with their spans in one list, which is no longer than the text."""
    per_doc = spans.groupBy("doc", "text_key").agg(F.collect_set(F.struct("start", "windows", "settled", "file")).alias("spans"))
    return docs.join(per_doc.hint("shuffle_hash"), ["doc", "text_key"], how).withColumn("spans", F.coalesce("spans", F.array().cast(SPANS)))


def listed(batch: pa.RecordBatch) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Bounds of each row's spans, and the fields of all spans."""
    spans = batch["spans"]
    flat = spans.flatten()
    bounds = np.concatenate([[0], np.cumsum(pa.compute.list_value_length(spans).to_numpy(zero_copy_only=False))])
    return bounds.astype(np.int64), {f.name: flat.field(f.name).to_numpy(zero_copy_only=False) for f in flat.type}


def each_window(docs: DataFrame, mixed: DataFrame, symbols: Symbols, schema: pa.Schema, sql: str, describe: Callable) -> DataFrame:
    """One row for each window of the mixed runs.

    describe(symbols, length, positions) gives the columns of schema beside doc, text_key, start,
    settled and file.
    """

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = raw_texts(batch["text"])
            doc, key = (batch[c].to_numpy(zero_copy_only=False) for c in ("doc", "text_key"))
            own, spans = listed(batch)
            parts = []
            for low, high in chunks(offsets):
                ids, have, bounds = symbols(raw[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
                a, b = own[low], own[high]
                size = spans["windows"][a:b].astype(np.int64)
                row = np.repeat(np.arange(low, high), np.diff(own[low : high + 1])).repeat(size)
                start = spread(spans["start"][a:b].astype(np.int64), size)
                parts.append(describe(ids, have, bounds[row - low] + start) | {
                    "doc": doc[row], "text_key": key[row], "start": start.astype(np.int32),
                    "settled": spans["settled"][a:b].repeat(size), "file": spans["file"][a:b].repeat(size),
                })
                if sum(len(p["doc"]) for p in parts) > 200_000:
                    yield columns(parts, schema)
                    parts = []
            yield columns(parts, schema)

    return with_spans(docs, mixed, "inner").mapInArrow(expand, sql)


def covered(length: int, start: np.ndarray, windows: np.ndarray, window: int) -> np.ndarray:
    """Marks the symbols of a text that the spans' windows cover."""
    edge = np.zeros(length + 1, np.int32)
    np.add.at(edge, start, 1)
    np.add.at(edge, start + windows - 1 + window, -1)
    return np.cumsum(edge[:-1]) > 0
