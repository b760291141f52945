"""Benchmark passages in documents, found by multi-pattern search with shift tables.

The patterns are all windows of ten words of the benchmark items.  A table over short blocks of bytes
tells how far the search may jump because no pattern can end before; where it may not jump, the
block's hash selects the few patterns that end so, and a direct comparison decides.  Thousands of
places of a text are searched side by side.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import chunks, keyed, original_id, raw_texts, table

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLDED = np.full(256, 32, np.uint8)
for _low, _high in ((48, 57), (97, 122), (128, 255)):
    FOLDED[_low : _high + 1] = np.arange(_low, _high + 1)
FOLDED[65:91] = np.arange(97, 123)
LANES = 4096
TABLE_BITS = 18
SEARCH_BYTES = 1 << 20
RESULT_SQL = "doc long, text_key long, n_words long, hit_words array<int>, items array<string>"


class Patterns:
    """Patterns of similar length with their shift table and their buckets by last block."""

    def __init__(self, patterns: list[bytes]):
        self.patterns = patterns
        self.shortest = min(map(len, patterns))
        self.block = min(8, self.shortest)
        self.mask = np.uint64((1 << (8 * self.block)) - 1)
        self.farthest = self.shortest - self.block + 1
        self.shift = np.full(1 << TABLE_BITS, self.farthest, np.int64)
        heads = np.frombuffer(b"".join(p[: self.shortest] for p in patterns), np.uint8).reshape(-1, self.shortest)
        for end in range(self.block, self.shortest + 1):
            blocks = np.zeros((len(patterns), 8), np.uint8)
            blocks[:, : self.block] = heads[:, end - self.block : end]
            value = blocks.view("<u8").ravel()
            np.minimum.at(self.shift, self.slot(value), self.shortest - end)
        order = np.argsort(value, kind="stable")
        self.order, self.last = order, value[order]

    @staticmethod
    def slot(blocks: np.ndarray) -> np.ndarray:
        return ((blocks * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def find(self, text: bytes) -> Iterator[tuple[int, int]]:
        """(offset, pattern number) of all occurrences."""
        last = len(text) - self.shortest
        if last < 0:
            return
        at_byte = np.ndarray((len(text),), "<u8", text + bytes(8), 0, (1,))
        lane = max(self.farthest, -(-(last + 1) // LANES))
        at = np.arange(0, last + 1, lane)
        stop = np.minimum(at + lane, last + 1)
        while len(at):
            blocks = at_byte[at + self.farthest - 1] & self.mask
            jump = self.shift[self.slot(blocks)]
            here = np.flatnonzero(jump == 0)
            if len(here):
                low, high = np.searchsorted(self.last, blocks[here]), np.searchsorted(self.last, blocks[here], "right")
                for k in np.flatnonzero(high > low):
                    place = int(at[here[k]])
                    for number in self.order[low[k] : high[k]]:
                        if text.startswith(self.patterns[number], place):
                            yield place, int(number)
            at = at + np.maximum(jump, 1)
            more = at < stop
            at, stop = at[more], stop[more]


def item_windows(items: list[tuple[str | None, str | None]], length: int) -> dict[bytes, set[str]]:
    """Patterns of the items: ` w1 ... w10 ` with the ids of the items that have them."""
    found: dict[bytes, set[str]] = {}
    for item_id, text in items:
        words = WORD.findall((text or "").encode().lower())
        for i in range(max(1, len(words) - length + 1) if words else 0):
            found.setdefault(b" " + b" ".join(words[i : i + length]) + b" ", set()).add(item_id)
    return found


def folded(raw: np.ndarray, offsets: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Texts as lower-case words with one space around each and a newline between texts, and each text's start."""
    n = len(offsets) - 1
    lengths = np.diff(offsets)
    # Three more bytes per text: a space before it, a space and a newline after it.
    text = np.full(len(raw) + 3 * n, 32, np.uint8)
    begin = offsets[:-1] - offsets[0] + 3 * np.arange(n)
    text[np.arange(len(raw)) + np.repeat(begin + 1 - (offsets[:-1] - offsets[0]), lengths)] = FOLDED[raw]
    text[begin + lengths + 2] = 10
    keep = np.ones(len(text), bool)
    np.logical_or(text[1:] != 32, text[:-1] != 32, out=keep[1:])
    starts = np.concatenate([[0], np.cumsum(keep)])[np.append(begin, len(text))]
    return text[keep].tobytes(), starts


def search(docs: DataFrame, items: list[tuple[str, str]], length: int) -> DataFrame:
    """Per document its words, the numbers of words hit by the items' windows, and those items."""
    windows = item_windows(items, length)
    by_size: dict[int, list[bytes]] = {}
    for pattern in windows:  # a short pattern would shorten the jumps of all others
        by_size.setdefault(min(len(pattern).bit_length(), 6), []).append(pattern)
    groups = list(by_size.values())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [Patterns(group) for group in groups]
        for batch in batches:
            raw, offsets = raw_texts(batch["text"])
            counts, hits, found = [], [[] for _ in range(len(batch))], [set() for _ in range(len(batch))]
            for low, high in chunks(offsets, SEARCH_BYTES):
                text, starts = folded(raw[offsets[low] : offsets[high]], offsets[low : high + 1])
                spaces = np.concatenate([[0], np.cumsum(np.frombuffer(text, np.uint8) == 32)])
                counts.append(np.maximum(np.diff(spaces[starts]) - 1, 0))
                for patterns in searches:
                    for place, number in patterns.find(text):
                        k = int(np.searchsorted(starts, place, "right")) - 1
                        pattern = patterns.patterns[number]
                        first = int(spaces[place] - spaces[starts[k]])
                        hits[low + k].append(range(first, first + pattern.count(b" ") - 1))
                        found[low + k] |= windows[pattern]
            yield pa.RecordBatch.from_arrays([
                batch["doc"], batch["text_key"],
                pa.array(np.concatenate(counts) if counts else [], pa.int64()),
                pa.array([sorted(set().union(*h)) for h in hits], pa.list_(pa.int32())),
                pa.array([sorted(i for i in f if i is not None) for f in found], pa.list_(pa.string())),
            ], ["doc", "text_key", "n_words", "hit_words", "items"])

    return docs.mapInArrow(scan, RESULT_SQL)


def find_contamination(docs: DataFrame, benchmark: DataFrame, length: int = 10, block_bytes: int = 8 << 20) -> DataFrame:
    """Which words of each document belong to benchmark items (item_id, text).

    A window is `length` consecutive words of an item; a shorter item is one window.  Words are runs of
    digits, letters a-z after lower-casing A-Z, and non-ASCII characters.  Returns doc_id, n_words,
    hit_words (numbers of the words inside an occurrence) and items (their item_ids, as text).  Null or
    wordless texts have no words and wordless items no windows; an item without id hits, but isn't
    listed.  A benchmark over `block_bytes` is searched block by block, so no task holds more; the search
    tables take some 35 times a block's text.  Repeated rows and ids stay rows of their own.
    """
    docs = keyed(docs)
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    if blocks == 1:
        found = search(docs, [tuple(r) for r in items.collect()], length)
        return found.select(original_id(), "n_words", "hit_words", "items")
    part = F.pmod(F.xxhash64("text"), F.lit(blocks))
    found = None
    for k in range(blocks):
        one = search(docs, [tuple(r) for r in items.where(part == k).collect()], length)
        found = one if found is None else found.unionByName(one)
    # Rows equal in both keys have equal results, so each of them can take the merged one.
    merged = found.groupBy("doc", "text_key").agg(F.max("n_words").alias("n_words"), F.collect_list("hit_words").alias("h"), F.collect_list("items").alias("i"))
    merged = merged.withColumns({"hit_words": F.array_distinct(F.flatten("h")), "items": F.array_distinct(F.flatten("i"))})
    return docs.select("doc", "text_key").join(merged, ["doc", "text_key"]).select(original_id(), "n_words", "hit_words", "items")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words stand in ten-word windows of benchmark items, and which items."""
    found = find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    n_hit = F.size("hit_words").cast("long")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
