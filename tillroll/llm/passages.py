"""Cuts passages that an earlier document already has, by refining buckets of word sequences.

Works like the removal of repeated bytes, with words in place of bytes: a passage counts whatever the length
of its words, and the white space around what is left stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.llm.byte_repeats import repeats
from tillroll.llm.common import keyed, raw_texts, words
from tillroll.llm.repeats import covered, listed, with_spans
from tillroll.llm.word_repeats import word_ids


def without_words(text: np.ndarray, start: np.ndarray, end: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """The text's bytes without the marked words; a single space after one goes with it."""
    after = np.append(start[1:], len(text))
    alone = (after == end + 1) & (text[np.minimum(end, len(text) - 1)] == 32)
    edge = np.zeros(len(text) + 1, np.int32)
    np.add.at(edge, start[gone], 1)
    np.add.at(edge, np.where(alone, after, end)[gone], -1)
    return text[np.cumsum(edge[:-1]) == 0]


def cut_passages(docs: DataFrame, length: int = 50, gram: int = 30) -> DataFrame:
    """Documents without the words of `length`-word sequences that a document with a smaller id has too.

    Returns row (a struct of the document's columns), n_words, n_removed and kept (the text left; null stays
    null).  Sequences are judged on the input.  Rows that share an id keep what only they share, a null id
    comes last, and shorter texts stay whole.  gram only steers the work.
    """
    docs = keyed(docs, F.struct("*").alias("row"))
    schema = StructType([docs.schema["row"], *StructType.fromDDL("n_words long, n_removed long, kept string")])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = raw_texts(batch["text"])
            own, spans = listed(batch)
            rows = []
            for i in range(len(batch)):
                text, mine = raw[offsets[i] : offsets[i + 1]], slice(own[i], own[i + 1])
                if own[i + 1] == own[i]:
                    rows.append((len(text.tobytes().split()), 0, text.tobytes().decode()))
                    continue
                start, end, _, _ = words(text, np.array([0, len(text)]))
                gone = covered(len(start), spans["start"][mine], spans["windows"][mine], length)
                rows.append((len(start), int(gone.sum()), without_words(text, start, end, gone).tobytes().decode()))
            n, removed, kept = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], schema.names)

    spans = repeats(docs.drop("row"), word_ids, length, gram, earlier_only=True)
    found = with_spans(docs, spans, "left").mapInArrow(cut, schema)
    return found.withColumn("kept", F.when(F.col("row.text").isNotNull(), F.col("kept")))
