"""Similarity join of documents on the Jaccard similarity of their word n-grams.

MinHash signatures are cut into bands; texts that agree in a band meet in a bucket.  Equal texts are
one text with several owners from the start.  All members of a bucket are compared with each other, a
block of them with another block at a time, and only sums leave a block: how many links each text has,
and which texts the links hold together.  So a large group of copies isn't written out as pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import LOWER, SPACE, chunks, discard, keyed, original_id, raw_texts, stored, table, words
from tillroll.llm.windows import refine

SIGNED_SQL = "doc long, text_key long, same binary, bands array<long>"
SIGNED = pa.schema([("doc", pa.int64()), ("text_key", pa.int64()), ("same", pa.binary()), ("bands", pa.list_(pa.int64()))])


def choose_bands(threshold: float, recall: float, most_hashes: int = 128) -> tuple[int, int]:
    """(bands, rows): the longest bands that still find pairs at the threshold with the wanted recall."""
    best = (most_hashes, 1)
    for rows in range(2, most_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))
        if bands * rows > most_hashes:
            break
        best = (bands, rows)
    return best


def grams(raw: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the word n-grams of lower-cased texts, and their bounds; a text with fewer words has one n-gram."""
    _, _, ids, by_word = words(LOWER[raw], bounds, SPACE)
    n = np.diff(by_word)
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    out = np.concatenate([[0], np.cumsum(count)])
    long = refine(ids, 1, size)
    result = np.zeros(out[-1], np.uint64)
    at = np.arange(out[-1]) + np.repeat(by_word[:-1] - out[:-1], count)
    whole = np.repeat(n >= size, count)
    result[whole] = long[at[whole]]
    for k in np.flatnonzero((n > 0) & (n < size)):
        result[out[k]] = refine(ids[by_word[k] : by_word[k + 1]], 1, int(n[k]))[0] + np.uint64(n[k])
    return result, out


def sign(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """Signature bands of each text, and a digest that equal word sequences share; wordless texts are left out."""
    factors = np.random.default_rng(7).integers(1 << 62, size=bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = raw_texts(batch["text"])
            kept, same, found = [], [], []
            for low, high in chunks(offsets):
                text, bounds = raw[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
                ids, by_gram = grams(text, bounds, size)
                full = np.flatnonzero(np.diff(by_gram))
                if not len(full):
                    continue
                least = np.stack([np.minimum.reduceat(ids * f, by_gram[full]) for f in factors], axis=1)
                band = np.zeros((len(full), bands), np.uint64)
                for r in range(rows):
                    band = (band ^ (least[:, r::rows] >> np.uint64(7))) * np.uint64(0x9E3779B97F4A7C15)
                    band ^= band >> np.uint64(31)
                band += np.arange(bands, dtype=np.uint64)
                found.append(band.view(np.int64))
                kept.append(full + low)
                lower = LOWER[text]
                same += [xxhash.xxh3_128_digest(b" ".join(lower[bounds[k] : bounds[k + 1]].tobytes().split())) for k in full]
            at = np.concatenate(kept) if kept else np.zeros(0, np.int64)
            flat = np.concatenate(found).ravel() if found else np.zeros(0, np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * bands, pa.int32()), pa.array(flat))
            yield pa.RecordBatch.from_arrays([batch["doc"].take(pa.array(at)), batch["text_key"].take(pa.array(at)), pa.array(same, pa.binary()), lists], schema=SIGNED)

    return docs.mapInArrow(signed, SIGNED_SQL)


def in_common(row: np.ndarray, value: np.ndarray, n: int, width: int = 4096) -> np.ndarray:
    """How many values each two of n rows share; (row, value) are distinct."""
    found, column, times = np.unique(value, return_inverse=True, return_counts=True)
    shared = times > 1
    keep = shared[column]
    row, column = row[keep], (np.cumsum(shared) - 1)[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((n, n), np.float32)
    for low in range(0, int(shared.sum()), width):
        at = slice(*np.searchsorted(column, [low, low + width]))
        part = np.zeros((n, min(width, int(shared.sum()) - low)), np.float32)
        part[row[at], column[at] - low] = 1
        out += part @ part.T
    return out


def held_together(linked: np.ndarray) -> np.ndarray:
    """The first row that links lead to, for each row of a symmetric matrix."""
    first = np.arange(len(linked))
    while True:
        near = np.minimum(first, np.where(linked, first, len(first)).min(axis=1, initial=len(first)))
        near = near[near]
        if (near == first).all():
            return first
        first = near


def link(buckets: DataFrame, docs: DataFrame, size: int, threshold: float, block: int = 400) -> DataFrame:
    """(owner, other, n_links) from the pairs in the buckets (band, owner) whose whole n-gram sets are similar.

    The n_links of an owner add up to its links; a pair that meets in several buckets counts in the one
    with the smallest name.  The pairs (owner, other) connect what the links connect.
    """
    sets = buckets.groupBy("band").agg(F.count("*").alias("n"), F.sum(F.xxhash64("owner").cast("decimal(20,0)")).alias("members"))
    sets = sets.groupBy("n", "members").agg(F.min("band").alias("band"))  # buckets with the same members are one
    kept = stored(buckets.join(sets.select("band", F.ceil(F.col("n") / block).cast("int").alias("blocks")), "band"))
    bands = kept.groupBy("owner").agg(F.collect_list("band").alias("bands"))
    # The texts are shuffled at every size: a broadcast on small input would hide what a large one costs.
    texts = docs.join(bands.select("owner.*", "owner", "bands").hint("merge"), ["doc", "text_key"]).dropDuplicates(["doc", "text_key"])
    own = F.pmod(F.xxhash64("owner"), F.col("blocks")).cast("int")
    meets = kept.select("band", "owner", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with"))
    meets = meets.select("band", "owner", "own", F.least("own", "with").alias("low"), F.greatest("own", "with").alias("high"))

    def compare(met: pa.Table) -> pa.Table:
        met = met.combine_chunks()
        n, band, own = len(met), met["band"][0].as_py(), met["own"].to_numpy()
        raw, bounds = raw_texts(met["text"].combine_chunks())
        ids, by_gram = grams(raw[bounds[0] : bounds[-1]], bounds - bounds[0], size)
        sets = [np.unique(ids[low:high]) for low, high in zip(by_gram, by_gram[1:])]
        count = np.array([len(s) for s in sets])
        common = in_common(np.repeat(np.arange(n), count), np.concatenate(sets), n)
        linked = common >= threshold * (count[:, None] + count - common)
        np.fill_diagonal(linked, False)
        if met["low"][0] != met["high"][0]:
            linked &= own[:, None] != own
        first = held_together(linked)
        if linked.any():
            lists = met["bands"].combine_chunks()
            of, names = np.repeat(np.arange(n), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()
            before = names < band
            linked &= in_common(of[before], names[before], n) == 0
        owner = met["owner"].combine_chunks()
        found = pa.table({"owner": owner, "other": owner.take(pa.array(first)), "n_links": pa.array(linked.sum(axis=1), pa.int64())})
        return found.filter(pa.array((first != np.arange(n)) | linked.any(axis=1)))

    together = meets.join(texts.select("owner", "bands", "text"), "owner").groupBy("band", "low", "high")
    pair = "struct<doc:bigint,text_key:bigint>"
    return stored(together.applyInArrow(compare, f"owner {pair}, other {pair}, n_links long"))


def groups(links: DataFrame, most_rounds: int = 50) -> DataFrame:
    """(owner, first): the smallest owner that links lead to, for all owners with a link.

    All tables here grow with the links, so they are joined by merge: none is gathered in the driver.
    """
    edges = links.where("owner <> other").select("owner", "other")
    edges = stored(edges.unionByName(edges.select(F.col("other").alias("owner"), F.col("owner").alias("other"))).distinct())
    first = stored(edges.groupBy("owner").agg(F.least("owner", F.min("other")).alias("first")))
    for _ in range(most_rounds):
        near = edges.join(first.select(F.col("owner").alias("other"), "first").hint("merge"), "other").select("owner", "first")
        both = near.unionByName(first.select("owner", "first", F.col("first").alias("old")), allowMissingColumns=True)
        low = both.groupBy("owner").agg(F.min("first").alias("first"), F.max("old").alias("old"))
        jump = low.select(F.col("owner").alias("first"), F.col("first").alias("further"))
        after = stored(low.join(jump.hint("merge"), "first").select("owner", F.least("first", "further").alias("first"), "old"))
        changed = after.where("first <> old").limit(1).count()
        discard(first)
        first = after
        if not changed:
            discard(edges)
            return first.drop("old")
    raise RuntimeError("links form chains that are too long to follow")


def near_copies(docs: DataFrame, size: int = 5, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Groups of documents whose `size`-word n-gram sets are similar, directly or through others.

    Returns doc, text_key, class_id (the smallest doc_id of the group), n_links (verified links of the
    document's text to different texts) and stays (one row of each group).  Words are lower-cased, and
    texts of fewer than `size` words are compared as a whole.  Null and wordless texts are groups of
    their own, and stay.  recall is that of one pair at the threshold; higher similarities are found
    more surely.
    """
    docs = keyed(docs)
    bands, rows = choose_bands(threshold, recall)
    signed = stored(sign(docs, size, bands, rows))
    owner = F.struct("doc", "text_key")
    texts = stored(signed.groupBy("same").agg(F.min(owner).alias("owner"), F.first("bands").alias("bands")))
    members = texts.select("owner", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    links = link(stored(members.join(shared, "band")), docs, size, threshold)
    found = groups(links)
    counts = links.groupBy("owner").agg(F.sum("n_links").alias("n_links"))
    of_text = texts.join(found, "owner", "left").join(counts, "owner", "left").select("same", F.coalesce("first", "owner").alias("first"), "n_links")
    classed = signed.select("doc", "text_key", "same").dropDuplicates(["doc", "text_key"]).join(of_text, "same").drop("same")
    result = docs.select("doc", "text_key").join(classed, ["doc", "text_key"], "left")
    first = F.coalesce("first", owner)
    return result.select("doc", "text_key", first["doc"].alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), (first == owner).alias("stays"))


def documents_by_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of each document, with the number of links that lead to it."""
    return near_copies(table(spark, folder, "documents")).select(original_id(), "class_id", "n_links")
