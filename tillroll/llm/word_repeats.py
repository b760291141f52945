"""Removal of word sequences that an earlier document already has, by prefix-partitioned suffix trees.

Suffixes that may repeat are dealt out by a prefix of their words.  A prefix with more suffixes than fit
a task's memory is made longer, so each group builds its own subtree: suffixes in order, with the
common length of neighbours.  Nodes as deep as the wanted length are repeats.  A sequence so frequent
that even its full length is crowded is one deep node, found by a plain minimum.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import discard, keyed, original_id, raw_texts, stored, table, words
from tillroll.llm.repeats import covered, each_window, find_runs, listed, sift, with_spans

SUFFIXES = pa.schema([("suffix", pa.binary()), ("doc", pa.int64()), ("text_key", pa.int64()), ("start", pa.int32()), ("settled", pa.bool_())])
SUFFIXES_SQL = "suffix binary, doc long, text_key long, start int, settled boolean"
FOUND = pa.schema([("doc", pa.int64()), ("text_key", pa.int64()), ("start", pa.int32())])
RESULT = pa.schema([("doc", pa.int64()), ("text_key", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string()), ("kept", pa.string())])
RESULT_SQL = "doc long, text_key long, n_words long, n_removed long, kept_sha256 string, kept string"
ID_BYTES = 4
PREFIXES = (2, 6)  # words; a crowded prefix goes on to the next length, then to the whole sequence


def word_ids(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, int, np.ndarray]:
    _, _, ids, by_word = words(raw, bounds)
    return ids, 1, by_word


def deep_nodes(length: int):
    """Finds, in a partition's subtrees, suffixes below a node of `length` words with an earlier document."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, SUFFIXES) if (batches := list(batches)) else None
        if rows is None or not rows.num_rows:
            return
        doc, settled = rows["doc"].to_numpy(), rows["settled"].to_numpy()
        suffix = np.frombuffer(b"".join(rows["suffix"].to_pylist()), f"S{length * ID_BYTES}")
        order = np.lexsort((doc, suffix))
        symbols = suffix.view(np.uint32).reshape(-1, length)[order]
        common = np.cumprod(symbols[1:] == symbols[:-1], axis=1).sum(axis=1)
        node = np.concatenate([[0], np.cumsum(common < length)])
        earliest = doc[order][np.flatnonzero(np.diff(node, prepend=-1))][node]
        later = order[(earliest < doc[order]) & ~settled[order]]
        yield pa.RecordBatch.from_arrays([pa.array(rows[f.name].to_numpy()[later], f.type) for f in FOUND], schema=FOUND)

    return find


def repeated_words(docs: DataFrame, length: int, gram: int, group_size: int) -> DataFrame:
    """Spans (doc, text_key, start, windows) of `length`-word sequences that an earlier document has."""
    sifted = sift(find_runs(docs, word_ids, length, gram), earlier_only=True)

    def name(ids: np.ndarray, have: int, at: np.ndarray) -> dict[str, np.ndarray]:
        return {"suffix": ids.astype(np.uint32)[at[:, None] + np.arange(length)]}

    suffixes = stored(each_window(docs, sifted.where("mixed"), word_ids, SUFFIXES, SUFFIXES_SQL, name))
    depth, grouped = F.lit(length), suffixes
    for n in sorted((n for n in PREFIXES if n < length), reverse=True):
        prefix = F.substring("suffix", 1, n * ID_BYTES)
        crowded = suffixes.groupBy(prefix.alias("prefix")).agg(F.count("*").alias("n")).where(F.col("n") > group_size)
        # Few prefixes are crowded; as a table of known size they can be sent to the suffixes.
        crowded = stored(crowded.select("prefix", F.lit(True).alias(f"crowded_{n}")))
        grouped = grouped.join(crowded, prefix == crowded["prefix"], "left").drop("prefix")
        depth = F.when(F.col(f"crowded_{n}").isNull(), n).otherwise(depth)
    grouped = grouped.select(*SUFFIXES.names, depth.alias("depth"))
    in_trees = (
        grouped.where(F.col("depth") < length)
        .repartition(F.expr(f"substring(suffix, 1, depth * {ID_BYTES})"))
        .select(*SUFFIXES.names)
        .mapInArrow(deep_nodes(length), "doc long, text_key long, start int")
    )
    frequent = grouped.where(F.col("depth") == length)
    earliest = frequent.groupBy("suffix").agg(F.min("doc").alias("earliest"))
    alone = frequent.where("not settled").join(earliest, "suffix").where("earliest < doc").select("doc", "text_key", "start")
    spans = ["doc", "text_key", "start", "windows", F.lit(True).alias("settled"), F.lit(0).cast("long").alias("file")]
    single = in_trees.unionByName(alone).withColumn("windows", F.lit(1))
    found = stored(sifted.where("settled").select(*spans).unionByName(single.select(*spans)))
    discard(sifted, suffixes)
    return found


def remove_repeated_words(docs: DataFrame, length: int = 13, gram: int = 4, group_size: int = 100_000) -> DataFrame:
    """Each document without the words of `length`-word sequences that a smaller doc_id also has.

    Returns doc, text_key, n_words, n_removed, kept_sha256 and kept (words joined by one space).  All
    sequences are judged on the input.  The first document with a sequence keeps it, however often it
    repeats there; so do rows that share an id.  A null id comes after all others.  Null, empty and
    shorter texts keep their words.  group_size is the number of suffixes a prefix may hold before it
    is made longer; gram only steers the work.
    """
    docs = keyed(docs)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = raw_texts(batch["text"])
            own, spans = listed(batch)
            rows = []
            for i in range(len(batch)):
                kept = raw[offsets[i] : offsets[i + 1]].tobytes().split()
                n, mine = len(kept), slice(own[i], own[i + 1])
                if own[i + 1] > own[i]:
                    kept = list(compress(kept, ~covered(n, spans["start"][mine], spans["windows"][mine], length)))
                text = b" ".join(kept)
                rows.append((n, n - len(kept), hashlib.sha256(text).hexdigest(), text.decode()))
            values = list(zip(*rows)) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([batch["doc"], batch["text_key"], *(pa.array(v, f.type) for v, f in zip(values, list(RESULT)[2:]))], schema=RESULT)

    return with_spans(docs, repeated_words(docs, length, gram, group_size), "left").mapInArrow(cut, RESULT_SQL)


def repeated_words_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 13-word sequences of earlier documents, as digests."""
    return remove_repeated_words(table(spark, folder, "documents")).select(original_id(), "n_words", "n_removed", "kept_sha256")
