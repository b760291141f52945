"""Fill-in-the-middle examples: texts cut at two places, with the middle moved to the end.

A text's units are words with the white space before them.  The cuts are drawn as numbers of units; an
indexable skip list tells where in the text they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import SPACE, chunks, raw_texts, table

CHUNK_BYTES = 1 << 20
MARKS = ("<P>", "<S>", "<M>")  # before the prefix, the suffix and the middle
RESULT = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                    ("middle_chars", pa.int64()), ("output", pa.string())])
RESULT_SQL = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class SkipList:
    """Widths of units in characters, to be summed up to any unit.

    About every fourth node of a lane also stands in the lane above, where it carries how many units
    and how many characters lie before that lane's next node.
    """

    def __init__(self, chars: np.ndarray):
        units = np.ones(len(chars), np.int64)
        self.lanes, self.below = [(units, chars)], []
        while len(units) > 4:
            raised = np.arange(len(units), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) < np.uint64(1 << 62)
            nodes = np.flatnonzero(raised)  # the first node always is
            self.below.append(np.append(nodes, len(units)))
            units, chars = np.add.reduceat(units, nodes), np.add.reduceat(chars, nodes)
            self.lanes.append((units, chars))

    def chars_before(self, ranks: np.ndarray) -> np.ndarray:
        """Characters of the first `rank` units, for many ranks side by side."""
        left, passed, node = ranks.copy(), np.zeros(len(ranks), np.int64), np.zeros(len(ranks), np.int64)
        for level in range(len(self.lanes) - 1, -1, -1):
            units, chars = (np.append(width, 0) for width in self.lanes[level])
            moving = np.arange(len(ranks))
            while len(moving):
                at = node[moving]
                fits = (at < len(units) - 1) & (units[at] <= left[moving])
                moving, at = moving[fits], at[fits]
                left[moving] -= units[at]
                passed[moving] += chars[at]
                node[moving] += 1
            if level:
                node = self.below[level - 1][node]
        return passed


def unit_ends(raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where units end: after each word, and after white space that ends a text."""
    word = ~SPACE[raw]
    last = np.zeros(len(raw), bool)
    last[:-1] = word[:-1] & ~word[1:]
    last[bounds[1:][np.diff(bounds) > 0] - 1] = True
    return np.flatnonzero(last) + 1


def cut_places(raw: np.ndarray, bounds: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Units of each text, and the characters before its two cuts, in order."""
    ends = unit_ends(raw, bounds)
    before = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    by_unit = np.searchsorted(ends, bounds, "right")
    n = np.diff(by_unit)
    ranks = np.sort(draws % (n[:, None] + 1), axis=1) + by_unit[:-1, None]
    widths = np.diff(before[ends], prepend=0)
    places = SkipList(widths).chars_before(ranks.ravel()).reshape(-1, 2)
    return n, places - before[bounds[:-1], None]


def draws(seed: int) -> list[Column]:
    """Four numbers below 2 ** 32 that depend on the seed and the doc_id (null: no digits) alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def move_middles(docs: DataFrame, seed: int = 42, moved: int = 50, suffix_first: int = 80) -> DataFrame:
    """Fill-in-the-middle examples of documents (doc_id, text).

    `moved` percent of the texts become `<P>`prefix`<S>`suffix`<M>`middle (form psm) or, `suffix_first`
    percent of these, `<S>`suffix`<P>`prefix`<M>`middle (spm).  The others stay plain, as do texts that
    are null or empty or hold one of the marks.  Returns doc_id, n (units), form, prefix_chars and
    middle_chars (characters; null if plain) and output.  Rows that repeat an id are cut alike if their
    texts are equal.  Further columns are ignored.
    """

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = raw_texts(batch["text"])
            cuts = np.stack([batch["cut_1"], batch["cut_2"]], axis=1)
            for low, high in chunks(offsets, CHUNK_BYTES):
                bounds = offsets[low : high + 1] - offsets[low]
                n, places = cut_places(raw[offsets[low] : offsets[high]], bounds, cuts[low:high])
                part = batch.slice(low, high - low)
                rows = []
                for text, form, (first, second) in zip(part["text"].to_pylist(), part["form"].to_pylist(), places.tolist()):
                    if not text or any(mark in text for mark in MARKS):
                        form = "plain"
                    prefix, middle, suffix = text[:first], text[first:second], text[second:]
                    p, s, m = MARKS
                    output = {"plain": text, "psm": f"{p}{prefix}{s}{suffix}{m}{middle}", "spm": f"{s}{suffix}{p}{prefix}{m}{middle}"}[form]
                    rows.append((form, None, None, output) if form == "plain" else (form, first, second - first, output))
                values = [part["doc_id"], n, *zip(*rows)]
                yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(values, RESULT)], schema=RESULT)

    first, second, third, fourth = draws(seed)
    form = F.when(third % 100 >= moved, "plain").when(fourth % 100 < suffix_first, "spm").otherwise("psm")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                        first.alias("cut_1"), second.alias("cut_2"), form.alias("form"))
    return texts.mapInArrow(move, RESULT_SQL)


def restored(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    part = F.split(output, "<[PSM]>", -1)
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))


def documents_with_moved_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle form, cuts and digests of each document's example and of the text restored from it."""
    made = move_middles(table(spark, folder, "documents"))
    text = restored(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(text, 256).alias("restored_sha256"))
