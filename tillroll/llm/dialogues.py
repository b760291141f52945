"""Repair of conversations whose turns are missing, empty, repeated, cut off or out of order.

A sound conversation is empty or has a system turn at most, then pairs of a user's and an assistant's turn.
The cheapest edits that lead there are found by dynamic programming over the turns.  Many sets of edits
may cost the same.  To pick the first in the alphabet, the places on cheapest ways are ranked by their next
edit, then by their next 2, 4, 8 ... edits: the rank of a stretch follows from those of its two halves, and
pointers over ever longer stretches lead along the chosen way.

Only one byte a turn is gathered per conversation, as in the result's list of edits.  The texts stay apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.llm.common import stored

PIECE_BITS = 12  # a long conversation is worked on in pieces of at most 4096 turns
CODES = "abcdefghijklmnop"  # kind of role + 4 * fault
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
SPACES = " \t\n\x0b\f\r"
DELETE, INSERT, KEEP, REROLE = b"DIKR"
INSERT_COST, REROLE_COST, DELETE_COST, TRUNCATED_COST = 3, 3, 4, 3
FAR = 1 << 40

# What stands so far: nothing, a system turn, a user's turn last, an assistant's turn last.
FOLLOWS = np.array([2, 2, 3, 2])  # after the one turn that may be added to each
KEPT = np.array([[1, -1, -1, -1], [2, 2, -1, 2], [-1, -1, 3, -1], [-1] * 4])  # after a system, user, assistant or other turn
CLOSING = np.array([0, 2, 1, 0])  # turns to add so that the conversation may end
LEGAL = np.zeros((4, 4), bool)
LEGAL[[0, 1, 2], [1, 2, 1]] = True


def edit_costs(kind: np.ndarray, fault: np.ndarray, ahead: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cost to the end from each state if a turn is deleted, kept or given another role; ahead: cost after the turn."""
    to, cut = KEPT[kind], TRUNCATED_COST * (fault == TRUNCATED)[..., None]
    stays = ~np.isin(fault, (BLANK, DUPLICATE))[..., None]
    keep = np.where(stays & (to >= 0), np.take_along_axis(ahead, np.maximum(to, 0), -1) + cut, FAR)
    return ahead + DELETE_COST, keep, np.where(stays, ahead[..., FOLLOWS] + REROLE_COST + cut, FAR)


def costs_to_end(kind: np.ndarray, fault: np.ndarray, sizes: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Least cost from (turn, conversation, state) on, for conversations of `sizes` turns side by side; end: cost after their last."""
    cost = np.broadcast_to(end, (kind.shape[0] + 1, *end.shape)).copy()
    for i in range(kind.shape[0] - 1, -1, -1):
        best = np.minimum.reduce(edit_costs(kind[i], fault[i], cost[i + 1]))
        for _ in range(2):  # more than two added turns in a row lead back to the same state
            best = np.minimum(best, best[:, FOLLOWS] + INSERT_COST)
        cost[i] = np.where((i < sizes)[:, None], best, end)
    return cost


def first_edits(kind: np.ndarray, fault: np.ndarray, sizes: np.ndarray, state: np.ndarray, end: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """The alphabetically first of the cheapest edits of each conversation from its state on, and the state they lead to.

    No two edits with one initial lead from a place to different places, so initials alone tell ways apart.
    """
    cost = costs_to_end(kind, fault, sizes, end)
    turns, n = kind.shape
    place = np.arange((turns + 1) * n * 4).reshape(turns + 1, n, 4)
    letter, after = np.zeros(place.shape, np.int64), place.copy()
    here, below = place[:-1], place[1:]
    delete, keep, rerole = edit_costs(kind, fault, cost[1:])
    ways = [  # the last that fits wins, so the first initial comes last
        (REROLE, rerole, below[..., FOLLOWS]),
        (KEEP, keep, np.take_along_axis(below, np.maximum(KEPT[kind], 0), -1)),
        (INSERT, cost[:-1][..., FOLLOWS] + INSERT_COST, here[..., FOLLOWS]),
        (DELETE, delete, below),
    ]
    inside = (np.arange(turns)[:, None] < sizes)[..., None]
    for initial, total, to in ways:
        cheapest = inside & (total == cost[:-1])
        letter[:-1][cheapest] = initial
        after[:-1][cheapest] = to[cheapest]
    letter, pointers = letter.ravel(), [after.ravel()]
    _, rank = np.unique(letter, return_inverse=True)
    while True:
        _, rank = np.unique(rank * len(rank) + rank[pointers[-1]], return_inverse=True)
        if not letter[pointers[-1]].any():
            break
        pointers.append(pointers[-1][pointers[-1]])
    start = place[0, np.arange(n), state]
    _, one, of = np.unique(rank[start], return_index=True, return_inverse=True)  # equal ranks: equal edits
    way = start[one][:, None]
    for pointer in reversed(pointers):
        way = np.stack([way, pointer[way]], axis=2).reshape(len(way), -1)
    edits = [row.tobytes().rstrip(b"\0") for row in letter[way].astype(np.uint8)]
    return [edits[k] for k in of], pointers[-1][start] % 4


def repairs(codes: list[np.ndarray]) -> list[tuple[bytes, int]]:
    """Edits and cost for each conversation, given as codes of its turns."""
    found: list[tuple[bytes, int]] = [(b"", 0)] * len(codes)
    closing = CLOSING * INSERT_COST
    sizes = np.array([len(c) for c in codes])
    piece = 1 << PIECE_BITS
    for k in np.flatnonzero(sizes > piece):
        parts = [codes[k][low : low + piece, None] for low in range(0, sizes[k], piece)]
        ends = [closing[None]]
        for part in reversed(parts):
            ends.append(costs_to_end(part % 4, part // 4, np.array([len(part)]), ends[-1])[0])
        cost, state, edits = int(ends.pop()[0, 0]), np.zeros(1, np.int64), []
        for part in parts:
            more, state = first_edits(part % 4, part // 4, np.array([len(part)]), state, ends.pop())
            edits += more
        found[k] = b"".join(edits) + b"I" * CLOSING[state[0]], cost
    short = np.flatnonzero(sizes <= piece)
    short = short[np.argsort(sizes[short], kind="stable")]
    while len(short):
        most = np.searchsorted(np.maximum(sizes[short], 8) * np.arange(1, len(short) + 1), 1 << 16) or 1
        now, short = short[:most], short[most:]
        rows = np.zeros((sizes[now[-1]], len(now)), np.int64)
        for column, k in enumerate(now):
            rows[: sizes[k], column] = codes[k]
        end = np.broadcast_to(closing, (len(now), 4))
        kind, fault, nothing = rows % 4, rows // 4, np.zeros(len(now), np.int64)
        cost = costs_to_end(kind, fault, sizes[now], end)[0, :, 0]
        for k, edits, state, total in zip(now, *first_edits(kind, fault, sizes[now], nothing, end), cost):
            found[k] = edits + b"I" * CLOSING[state], int(total)
    return found


def in_order(turns: DataFrame) -> DataFrame:
    """Turns with `at`, a number that rises along each conversation, stored.  Null roles and texts become one space."""
    key = ["conv_id", "turn", "role", "text"]
    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in key[2:]))
    ordered = rows.repartitionByRange(*map(F.col, key)).sortWithinPartitions(*key)
    return stored(ordered.withColumn("at", F.monotonically_increasing_id()))


def with_faults(ordered: DataFrame) -> DataFrame:
    """(conv_id, turn, at, kind, fault) of each turn; the first fault that fits counts."""
    end = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    kind = F.coalesce(*(F.when(F.col("role").startswith(role), k) for k, role in enumerate("sua")), F.lit(3))
    same = F.md5(F.concat(F.octet_length("role").cast("string"), F.lit(":"), F.col("role"), F.col("text")))
    rows = ordered.select("conv_id", "turn", "at", kind.alias("kind"), end.alias("end"), same.alias("same"))
    first = rows.groupBy("conv_id", "same").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = F.when(F.col("end") == "", BLANK).when(F.col("first").isNull(), DUPLICATE).when(~F.col("end").isin(*".!?"), TRUNCATED).otherwise(0)
    return rows.join(first, "at", "left").select("conv_id", "turn", "at", "kind", fault.alias("fault"))


def plan_repairs(faults: DataFrame) -> DataFrame:
    """Per conversation: edits, their cost, illegal (neighbours in a wrong order) and where its turns are."""
    code = F.substring(F.lit(CODES), F.col("kind") + 4 * F.col("fault") + 1, F.lit(1))
    turn = F.array_sort(F.collect_list(F.struct("at", code.alias("code"))))
    pieces = faults.groupBy("conv_id", F.shiftright("at", PIECE_BITS).alias("piece")).agg(turn.alias("turns"))
    piece = F.struct(F.col("turns")[0]["at"].alias("at"), F.array_join("turns.code", "").alias("codes"))
    whole = pieces.groupBy("conv_id").agg(F.array_sort(F.collect_list(piece)).alias("pieces"))
    schema = StructType([whole.schema["conv_id"], *StructType.fromDDL("edits string, cost long, illegal long, system boolean, starts array<long>, sizes array<int>")])

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = batch["pieces"].to_pylist()
            codes = [np.frombuffer("".join(p["codes"] for p in row).encode(), np.uint8).astype(np.int64) - ord("a") for row in pieces]
            rows = []
            for row, code, (edits, cost) in zip(pieces, codes, repairs(codes)):
                deleted = len(edits) - len(edits.lstrip(b"D"))
                system = edits[deleted : deleted + 1] == b"K" and code[deleted] % 4 == 0
                illegal = int((~LEGAL[code[:-1] % 4, code[1:] % 4]).sum())
                rows.append((edits.decode(), cost, illegal, bool(system), [p["at"] for p in row], [len(p["codes"]) for p in row]))
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.int64()), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], *(pa.array(v, k) for v, k in zip(zip(*rows), kinds))], schema.names)

    return whole.mapInArrow(plan, schema)


def repaired_turns(plans: DataFrame, ordered: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, place (their order), role and text (empty if added)."""
    schema = StructType([plans.schema["conv_id"], *StructType.fromDDL("place long, at long, role string")])

    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, row in enumerate(batch.select(["edits", "system", "starts", "sizes"]).to_pylist()):
                edits = np.frombuffer(row["edits"].encode(), np.uint8)
                at = np.concatenate([np.arange(start, start + size) for start, size in zip(row["starts"], row["sizes"])])
                own = edits != INSERT
                left = np.flatnonzero(edits != DELETE)
                source = np.append(at, -1)[np.where(own, np.cumsum(own) - 1, len(at))[left]]
                user = np.arange(len(left)) % 2 == int(row["system"])
                role = np.where(edits[left] == KEEP, None, np.where(user, "user", "assistant"))
                yield pa.RecordBatch.from_arrays([
                    batch["conv_id"].take(pa.array(np.full(len(left), k))), pa.array(left), pa.array(source, mask=source < 0), pa.array(role, pa.string())
                ], schema.names)

    steps = plans.mapInArrow(turns, schema)
    own = steps.where("at is not null").join(ordered.select("at", F.col("role").alias("was"), "text"), "at")
    own = own.select("conv_id", "place", F.coalesce("role", "was").alias("role"), "text")
    return own.unionByName(steps.where("at is null").select("conv_id", "place", "role", F.lit("").alias("text")))


def digests(turns: DataFrame) -> DataFrame:
    """conv_id and repaired_sha256, of the lines `role:text` of its turns; one turn is held at a time."""
    lines = turns.select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL("repaired_sha256 string")])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, name, state = pa.null(), None, None
        for batch in batches:
            ids, done = batch["conv_id"].type, []
            for new, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
                if state is None or new != name:
                    done += [(name, state.hexdigest())] if state else []
                    name, state = new, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], ids), pa.array([d for _, d in done], pa.string())], schema.names)
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([name], ids), pa.array([state.hexdigest()])], schema.names)

    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(digest, schema)


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong in each conversation of turns (conv_id, turn, role, text), and its cheapest repair.

    Turns go by their number, then role and text; null numbers come first, and a null conv_id is a
    conversation like others.  Returns conv_id, gaps (numbers missing between the least and the greatest),
    blank, duplicate and truncated (turns with that fault first), illegal (neighbours whose roles don't
    follow each other), cost, audit (initials of the edits: Delete, Insert, Keep, Rerole) and
    repaired_sha256.  Further columns are ignored.
    """
    ordered = in_order(turns)
    faults = stored(with_faults(ordered))
    plans = stored(plan_repairs(faults))
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    names = [("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED)]
    counts = faults.groupBy("conv_id").agg(F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), *(F.count_if(F.col("fault") == k).alias(n) for n, k in names))
    hashes = digests(repaired_turns(plans, ordered))
    plans, counts, hashes = plans.alias("p"), counts.alias("c"), hashes.alias("h")
    joined = plans.join(counts, F.col("p.conv_id").eqNullSafe(F.col("c.conv_id"))).join(hashes, F.col("p.conv_id").eqNullSafe(F.col("h.conv_id")), "left")
    sha = F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    return joined.select("p.conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", F.col("edits").alias("audit"), sha)
