"""Repetition inside a document, by a suffix array over its words.

Suffixes are ordered by doubling: the rank of a suffix by its first 2n words comes from two ranks by n
words.  The common lengths of neighbours in that order show all maximal repeated sequences; their
spans together are the repeated part of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import SPACE, chunks, columns, raw_texts, table, words

SYMBOLS = np.zeros(256, np.int64)
SYMBOLS[list(b"#*$%&|<>")] = 1
FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80
RESULT = pa.schema([("doc_id", pa.int64())] + [(n, pa.int64()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat")])
RESULT_SQL = ", ".join(f"{f.name} long" for f in RESULT)


def suffix_ranks(ids: np.ndarray, text: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... words; the last ones are all different.

    A rank is the place in the suffix array at which the group of equal suffixes begins.
    """
    n = len(ids)
    ranks, open_, following, levels, width = np.zeros(n, np.int64), np.arange(n), ids, [], 0
    while len(open_):
        if width:
            after = np.minimum(open_ + width, n - 1)
            following = np.where(open_ + width < end[open_], ranks[after], -1)
            order = np.argsort(ranks[open_] * np.int64(n + 1) + following, kind="stable")
        else:
            order = np.lexsort((ids, text))
        at, following = open_[order], following[order]
        group = ranks[at] if width else text[at]
        old = np.concatenate([[True], group[1:] != group[:-1]])
        new = old | np.concatenate([[True], following[1:] != following[:-1]])
        place = np.arange(len(at))
        first = np.maximum.accumulate(np.where(new, place, 0))
        ranks = ranks.copy()
        ranks[at] = ranks[at] + first - np.maximum.accumulate(np.where(old, place, 0)) if width else first
        levels.append(ranks)
        open_ = at[~(new & np.append(new[1:], True))]
        width = 2 * width or 1
    return levels


def repeat_lengths(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each word, how long the longest sequence from it is that also starts elsewhere in its text."""
    longest = np.zeros(len(ids) + 1, np.int64)
    if len(ids) < 2:
        return longest[:-1]
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    end = bounds[1:][text]
    levels = suffix_ranks(ids, text, end)
    order = np.argsort(levels[-1])
    a, b = order[:-1], order[1:]
    common = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        i, j = a + common, b + common
        open_ = (i < end[a]) & (j < end[b])
        i, j = np.where(open_, i, 0), np.where(open_, j, 0)
        common += (open_ & (levels[k][i] == levels[k][j])).astype(np.int64) << k
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return longest[:-1]


def repetition(docs: DataFrame, least: int = 8) -> DataFrame:
    """Figures of repetition for each document (doc_id, text).

    n_words; word_chars (characters in words); n_symbols; n_dup_lines (lines with a word that equal an
    earlier line); n_repeat_words (words inside sequences of `least` words or more that occur twice in
    the text, the first occurrence included); longest_repeat (words of the longest such sequence, else
    0).  A null or blank text has 0 everywhere.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = raw_texts(batch["text"])
            parts = []
            for low, high in chunks(offsets):
                text, bounds = raw[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
                start, end, ids, by_word = words(text, bounds)
                length = repeat_lengths(ids, by_word)
                length[length < least] = 0
                edge = np.bincount(np.arange(len(ids)), length > 0, len(ids) + 1) - np.bincount((np.arange(len(ids)) + length)[length > 0], minlength=len(ids) + 1)
                repeated = np.cumsum(edge[:-1]) > 0

                def each(marks: np.ndarray, within: np.ndarray) -> np.ndarray:
                    return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[within])

                lines = [[x for x in text[a:b].tobytes().split(b"\n") if x.strip()] for a, b in zip(bounds[:-1], bounds[1:])]
                most = np.zeros(high - low, np.int64)
                np.maximum.at(most, np.repeat(np.arange(high - low), np.diff(by_word)), length)
                parts.append({
                    "doc_id": np.arange(low, high), "n_words": np.diff(by_word), "word_chars": each(FIRST_BYTE[text] & ~SPACE[text], bounds),
                    "n_symbols": each(SYMBOLS[text], bounds), "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines]),
                    "n_repeat_words": each(repeated, by_word), "longest_repeat": most,
                })
            found = columns(parts, RESULT)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *found.columns[1:]], schema=RESULT)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(measure, RESULT_SQL)


def keep_varied(figures: DataFrame, most_repeated: float = 0.3, longest: int = 200) -> DataFrame:
    """Adds base_failed (under 20 words, or over 30% of them repeated) and kept.

    kept also asks that at most `most_repeated` of the words repeat, and no sequence over `longest` words.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    varied = (F.col("n_repeat_words") <= most_repeated * F.col("n_words")) & (F.col("longest_repeat") <= longest)
    return figures.withColumns({"base_failed": failed, "kept": ~failed & varied})


def documents_by_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its figures of repetition, and whether it is varied enough to keep."""
    return keep_varied(repetition(table(spark, folder, "documents")))
