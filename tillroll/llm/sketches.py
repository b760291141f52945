"""Groups of near copies, found with HyperMinHash sketches.

A sketch deals a text's word n-grams out to registers.  Of the smallest hash in a register it keeps the
number of leading zeros and the bits that follow, in 16 bits together.  Texts that agree in a band of
registers meet; the similarity that their sketches show, less what chance collisions add, decides
whether their whole n-gram sets are compared.

Only connections matter here, not all pairs.  So a group's first member, its hub, is compared with all
others, and only those that don't match it are compared with the rest, in blocks of bounded size.

All joins are by merge: every table here grows with the texts, and packed as files it looks small enough
to be gathered in the driver long after it isn't.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import LOWER, NO_ID, chunks, discard, keyed, original_id, raw_texts, stored, table
from tillroll.llm.near_copies import choose_bands, grams, groups, held_together, in_common

HASH_BITS, MANTISSA_BITS = 40, 10
BLOCK = 400  # texts compared with as many others at once
SKETCHED = pa.schema([("doc", pa.int64()), ("text_key", pa.int64()), ("same", pa.binary()), ("size", pa.int64()), ("sketch", pa.binary())])
SKETCHED_SQL = "doc long, text_key long, same binary, size long, sketch binary"
OWNER = "struct<doc:bigint,text_key:bigint>"


def registers(ids: np.ndarray, bounds: np.ndarray, count: int) -> np.ndarray:
    """The sketch of each set of ids: `count` registers of 16 bits, 0 where no id falls."""
    mixed = (ids ^ (ids >> np.uint64(31))) * np.uint64(0xD1342543DE82EF95)
    of_text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    register = ((mixed & np.uint64(0xFFFFFF)) * np.uint64(count) >> np.uint64(24)).astype(np.int64)
    none = np.uint64(1 << HASH_BITS)
    least = np.full((len(bounds) - 1) * count, none)
    np.minimum.at(least, of_text * count + register, mixed >> np.uint64(64 - HASH_BITS) | np.uint64(1))
    mantissa, exponent = np.frexp(least.astype(np.float64))
    kept = ((mantissa * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.int64)
    packed = ((HASH_BITS - exponent + 1) << MANTISSA_BITS) + kept
    return np.where(least == none, 0, packed).astype(np.uint16).reshape(-1, count)


def sketch(docs: DataFrame, gram: int, count: int) -> DataFrame:
    """Sketch and set size of each text, and a digest that equal word sequences share."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = raw_texts(batch["text"])
            for low, high in chunks(offsets):
                text, bounds = LOWER[raw[offsets[low] : offsets[high]]], offsets[low : high + 1] - offsets[low]
                ids, by_gram = grams(text, bounds, gram)
                sizes = [len(np.unique(ids[a:b])) for a, b in zip(by_gram, by_gram[1:])]
                same = [xxhash.xxh3_128_digest(b" ".join(text[a:b].tobytes().split())) for a, b in zip(bounds, bounds[1:])]
                found = [row.tobytes() for row in registers(ids, by_gram, count)]
                part = batch.slice(low, high - low)
                yield pa.RecordBatch.from_arrays([part["doc"], part["text_key"], *(pa.array(v, f.type) for v, f in zip([same, sizes, found], list(SKETCHED)[2:]))], schema=SKETCHED)

    return docs.mapInArrow(sketched, SKETCHED_SQL)


def chance(sizes: np.ndarray, count: int) -> np.ndarray:
    """How often two registers of unlike sets are equal, for each two set sizes."""
    edges = np.exp(-np.outer(sizes / count, 0.5 ** np.arange(HASH_BITS + 1)))
    zeros = edges[:, 1:] - edges[:, :-1]  # how likely a register has so many leading zeros
    return zeros @ zeros.T / (1 << MANTISSA_BITS)


def sketches_similar(threshold: float) -> Callable[[pa.Table], np.ndarray]:
    def similar(rows: pa.Table) -> np.ndarray:
        """Pairs whose sketches don't rule out the threshold: up to five standard errors below it."""
        sketches = np.stack([np.frombuffer(s, np.uint16) for s in rows["sketch"].to_pylist()])
        n, count = sketches.shape
        equal, filled = np.zeros((n, n), np.int64), np.zeros((n, n), np.int64)
        width = count if n <= 64 else 1
        for part in (sketches[:, low : low + width] for low in range(0, count, width)):
            used = part > 0
            equal += ((part[:, None] == part) & used).sum(axis=2)
            filled += (used[:, None] | used).sum(axis=2)
        by_chance = chance(rows["size"].to_numpy(), count) * count
        share = (equal - by_chance) / np.maximum(filled - by_chance, 1e-9)
        return share >= threshold - 5 * np.sqrt(threshold * (1 - threshold) / filled)

    return similar


def sets_similar(gram: int, percent: int) -> Callable[[pa.Table], np.ndarray]:
    def similar(rows: pa.Table) -> np.ndarray:
        """Pairs whose whole n-gram sets share `percent` of their union."""
        raw, bounds = raw_texts(rows["text"].combine_chunks())
        ids, by_gram = grams(LOWER[raw[bounds[0] : bounds[-1]]], bounds - bounds[0], gram)
        sets = [np.unique(ids[low:high]) for low, high in zip(by_gram, by_gram[1:])]
        count = np.array([len(s) for s in sets])
        common = np.rint(in_common(np.repeat(np.arange(len(sets)), count), np.concatenate(sets), len(sets))).astype(np.int64)
        return 100 * common >= percent * (count[:, None] + count - common)

    return similar


def meet(members: DataFrame, probes: DataFrame, content: DataFrame, similar: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """(group, owner, other) that connect what is similar between each group's members and its probes.

    members and probes: group, owner; content: owner and what `similar` looks at.  A probe also stands among the members.
    """

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))

    sizes = blocks(members, "rows").join(blocks(probes, "columns").hint("merge"), "group").hint("merge")
    own = F.xxhash64("owner")

    def each(name: str):
        return F.explode(F.sequence(F.lit(0), F.col(name) - 1))

    laid = members.join(sizes, "group").select("group", "owner", F.lit(False).alias("probe"), F.pmod(own, "rows").cast("int").alias("row"), each("columns").alias("column"))
    laid = laid.unionByName(probes.join(sizes, "group").select("group", "owner", F.lit(True).alias("probe"), F.pmod(own, "columns").cast("int").alias("column"), each("rows").alias("row")))

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("probe", "descending"), ("place", "ascending")]).combine_chunks()
        probe = rows["probe"].to_numpy()
        first = held_together(similar(rows) & (probe[:, None] | probe))
        found = rows.select(["group", "owner"]).append_column("other", rows["owner"].take(pa.array(first)))
        return found.filter(pa.array(first != np.arange(len(first))))

    kind = members.schema["group"].dataType.simpleString()
    together = laid.join(content.hint("merge"), "owner").withColumn("place", own).groupBy("group", "row", "column")
    return together.applyInArrow(compare, f"group {kind}, owner {OWNER}, other {OWNER}")


def connect(members: DataFrame, content: DataFrame, similar: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Pairs (owner, other) that connect all that is similar within the groups of members (group, owner)."""
    sizes = members.groupBy("group").agg(F.min("owner").alias("owner"), F.count("*").alias("n"))
    near = stored(meet(members, sizes.select("group", "owner"), content, similar))
    apart = members.join(near.select("group", "owner").hint("merge"), ["group", "owner"], "left_anti")
    apart = apart.join(sizes.where("n > 2").select("group", F.col("owner").alias("hub")).hint("merge"), "group").where("owner <> hub").drop("hub")
    rest = stored(meet(members, stored(apart), content, similar))
    return near.unionByName(rest).select("owner", "other")


def buckets(texts: DataFrame, bands: int, rows: int) -> DataFrame:
    """(group, owner) of texts that agree in a band of registers; of bands with the same texts, one is kept."""
    width = 2 * rows
    band = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda i: F.struct(i.alias("i"), F.substring("sketch", i * width + 1, F.lit(width)).alias("part")))
    members = texts.select("owner", F.explode(band).alias("band")).where(F.col("band.part") != F.lit(bytes(width)))
    members = members.select(F.xxhash64("band.i", "band.part").alias("group"), "owner")
    shared = members.groupBy("group").agg(F.count("*").alias("n"), F.sum(F.xxhash64("owner").cast("decimal(20,0)")).alias("members")).where("n > 1")
    return members.join(shared.groupBy("n", "members").agg(F.min("group").alias("group")).select("group").hint("merge"), "group")


def near_copy_groups(docs: DataFrame, gram: int = 5, percent: int = 85, recall: float = 0.999999) -> DataFrame:
    """Groups of documents whose sets of `gram`-word n-grams share `percent` of their union, directly or through others.

    Returns doc (doc_id, null after all others), text_key, size (of the set) and first, the group's
    smallest doc.  Words are lower-cased; fewer than `gram` words are one n-gram.  Null, empty and wordless
    texts have no n-grams and are groups of their own.  Equal texts are one group, repeated rows and ids
    included.  recall is that of a pair at the threshold; more similar pairs are found more surely.
    """
    docs = keyed(docs)
    bands, rows = choose_bands(percent / 100, recall)
    sketched = stored(sketch(docs, gram, bands * rows))
    owner = F.struct("doc", "text_key")
    texts = sketched.where("size > 0").groupBy("same").agg(F.min(owner).alias("owner"), F.first("size").alias("size"), F.first("sketch").alias("sketch"))
    texts = stored(texts)
    met = stored(buckets(texts, bands, rows))
    likely = groups(connect(met, texts.select("owner", "size", "sketch"), sketches_similar(percent / 100)))
    whole = docs.join(likely.select("owner.*", "owner").hint("merge"), ["doc", "text_key"]).dropDuplicates(["doc", "text_key"])
    whole = stored(whole.select("owner", "text"))
    found = groups(connect(likely.select(F.col("first").alias("group"), "owner"), whole, sets_similar(gram, percent)))
    discard(met, whole)
    of_text = texts.join(found.hint("merge"), "owner", "left").select("same", F.coalesce("first", "owner")["doc"].alias("first"))
    return sketched.join(of_text.hint("merge"), "same", "left").select("doc", "text_key", "size", F.when(F.col("size") > 0, F.col("first")).otherwise(F.col("doc")).alias("first"))


def documents_by_sketch(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of each document, and whether it is the one to keep."""
    found = near_copy_groups(table(spark, folder, "documents"))
    component = F.when(F.col("first") != NO_ID, F.col("first"))
    return found.select(original_id(), F.col("size").alias("n_shingles"), component.alias("component_id"), (F.col("doc") == F.col("first")).alias("kept"))
