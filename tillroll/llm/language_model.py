"""Log-probabilities of texts under a backoff model learned from the corpus, run as a weighted automaton.

All words and the end of a text are the symbols.  Each context of up to two symbols is a state.  A state
has an arc for every symbol seen after it, and a failure arc, with a weight, to the state of the next
shorter context.  A text is read once from left to right; the state is carried along and the weights of
the arcs add up.  The whole automaton grows with the corpus, so it is never in one place: texts are dealt
into chunks, and each chunk is read by the part that it can reach.

For that part a chunk needs the corpus-wide counts of its own n-grams.  It sends their sorted names out,
by ranges of names, and gets back only the sums, in the same order; the names can be made again from the
texts.  One slice of the names is on the way at a time, so the shuffle stays small beside the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import LOWER, SPACE, chunks, columns, keyed, original_id, raw_texts, stored, table, words
from tillroll.llm.windows import spread

ORDER = 3
NOTHING, START, FINISH = np.uint64(0), np.uint64(1), np.uint64(2)  # the empty context, and what stands around texts
DISCOUNT = 0.75
CHUNK_BYTES = 8 << 20
SLICES = 3  # parts of the n-grams that are counted one after the other
PIECE_BYTES = 1 << 19  # of text that is scored at once
LANE = 256  # tokens of a text that are read one after the other; the lanes of a chunk advance together
SCORED = pa.schema([
    ("doc", pa.int64()), ("text_key", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
    ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64()),
])
ASKED_SQL = "chunk long, part long, names binary, n binary"
FOUND_SQL = "chunk long, part long, found binary"
SCORED_SQL = "doc long, text_key long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def extend(contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """The 64-bit names of contexts with one more symbol; after the empty context a symbol names itself."""
    mixed = (contexts ^ (contexts >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + symbols
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.where(contexts == NOTHING, symbols, mixed ^ (mixed >> np.uint64(32)))


def distinct(names: np.ndarray) -> np.ndarray:
    """The different names, sorted.  With counts numpy sorts them; without, it would build a slower hash table."""
    return np.unique(names, return_counts=True)[0]


@dataclass
class Counts:
    """For sorted names of n-grams: how often each was seen, how often followed, and by how many different symbols."""

    names: np.ndarray
    seen: np.ndarray
    followed: np.ndarray
    kinds: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> Counts:
        names = rows["gram"].to_numpy().view(np.uint64)
        order = np.argsort(names)
        return cls(names[order], *(rows[c].to_numpy()[order] for c in ("seen", "followed", "kinds")))

    def among(self, names: np.ndarray) -> Counts:
        """The counts of some of the names only: a small table is searched faster."""
        at, known = self.find(distinct(names))
        at = at[known]
        return Counts(self.names[at], self.seen[at], self.followed[at], self.kinds[at])

    def find(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the names stand, and which of them do."""
        if not len(self.names):
            return np.zeros(len(names), np.int64), np.zeros(len(names), bool)
        at = np.minimum(np.searchsorted(self.names, names), len(self.names) - 1)
        return at, self.names[at] == names


@dataclass
class Automaton:
    """States and arcs in the order of their names; the first state is the empty context."""

    states: np.ndarray
    failure: np.ndarray
    penalty: np.ndarray
    arcs: np.ndarray
    weight: np.ndarray
    target: np.ndarray

    def enter(self, grams: list[np.ndarray], places: np.ndarray) -> np.ndarray:
        """The state of the longest known context that ends at each place."""
        out = np.zeros(len(places), np.int64)
        for names in grams[: ORDER - 1]:
            at = np.minimum(np.searchsorted(self.states, names[places]), len(self.states) - 1)
            out = np.where(self.states[at] == names[places], at, out)
        return out

    def step(self, state: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next state of each lane and the weights on the way, failure arcs included."""
        state, following, score = state.copy(), np.zeros_like(state), np.zeros(len(state))
        open_ = np.arange(len(state))
        while len(open_):
            wanted = extend(self.states[state[open_]], symbol[open_])
            at = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            found = self.arcs[at] == wanted
            score[open_[found]] += self.weight[at[found]]
            following[open_[found]] = self.target[at[found]]
            open_ = open_[~found]
            score[open_] += self.penalty[state[open_]]
            state[open_] = self.failure[state[open_]]
        return following, score


def build(grams: list[np.ndarray], places: np.ndarray, counts: Counts, everything: float) -> Automaton:
    """The part of the automaton that texts can reach, with absolute discounting.

    What a context gives up by the discount goes to the next shorter one, down to single symbols, of
    which each counts once more than it was seen; `everything` is the sum of that.  All unseen words
    are one event.
    """
    found, rows = [], []  # for each length the different n-grams with a place of each, and the n-gram at every place
    for of_length in grams:
        names, first, row = np.unique(of_length, return_index=True, return_inverse=True)
        at, known = counts.find(names)
        seen, followed, kinds = (np.where(known, c[at], 0) if len(c) else np.zeros(len(names)) for c in (counts.seen, counts.followed, counts.kinds))
        found.append((names, first, seen, followed, kinds))
        rows.append(row)
    states, failing, penalty, contexts = [np.array([NOTHING])], [np.zeros(1, np.int64)], [np.zeros(1)], []
    for n in range(ORDER - 1):
        names, first, _, followed, kinds = found[n]
        own = np.zeros(len(names), bool)
        own[rows[n][places - 1]] = True
        own = np.flatnonzero(own & (followed > 0))
        number = np.zeros(len(names), np.int64)
        number[own] = sum(map(len, states)) + np.arange(len(own))
        failing.append(contexts[-1][rows[n - 1][first[own]]] if n else np.zeros(len(own), np.int64))
        states.append(names[own])
        penalty.append(np.log10(DISCOUNT * kinds[own] / followed[own]))
        contexts.append(number)
    names = np.concatenate(states)
    order = np.argsort(names)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    arcs, weight, target, shorter = [], [], [], np.zeros(0)
    for n, (different, first, seen, _, _) in enumerate(found):
        own = np.flatnonzero((grams[0][first] != START) & ((seen > 0) | (n == 0)))
        ends, chance = first[own], np.zeros(len(different))
        if n == 0:
            chance[own] = (seen[own] + 1) / everything
        else:
            _, _, _, followed, kinds = found[n - 1]
            context = rows[n - 1][ends - 1]
            left = DISCOUNT * kinds[context] * shorter[rows[n - 1][ends]]
            chance[own] = (seen[own] - DISCOUNT + left) / followed[context]
        following = np.zeros(len(own), np.int64)
        for number, row in zip(contexts[: n + 1], rows):
            following = np.where(number[row[ends]] > 0, number[row[ends]], following)
        arcs.append(different[own])
        weight.append(np.log10(chance[own]))
        target.append(place[following])
        shorter = chance
    by_name = np.argsort(np.concatenate(arcs))
    return Automaton(names[order], place[np.concatenate(failing)[order]], np.concatenate(penalty)[order],
                     *(np.concatenate(part)[by_name] for part in (arcs, weight, target)))


def named(ids: np.ndarray, bounds: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Names of the n-grams of each length that end at each place, where each text's tokens begin, and the places of all tokens.

    Before each text stand ORDER - 1 places that are no tokens.
    """
    n, pad = np.diff(bounds), ORDER - 1
    begin = bounds[:-1] + np.arange(len(n)) * (pad + 1) + pad
    symbols = np.full(len(ids) + len(n) * (pad + 1), START)
    symbols[np.arange(len(ids)) + np.repeat(begin - bounds[:-1], n)] = ids
    symbols[begin + n] = FINISH
    grams = [symbols]
    for _ in range(1, ORDER):
        grams.append(extend(np.concatenate([[START], grams[-1][:-1]]), symbols))
    return grams, begin, np.flatnonzero(symbols != START)


def word_pieces(batch: pa.RecordBatch, size: int = 1 << 17) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First and last text, word ids and their bounds, some texts at a time."""
    raw, offsets = raw_texts(batch["text"])
    for low, high in chunks(offsets, size):
        _, _, ids, bounds = words(LOWER[raw[offsets[low] : offsets[high]]], offsets[low : high + 1] - offsets[low], SPACE)
        yield low, high, ids, bounds


def count_grams(texts: DataFrame, longest: int = ORDER) -> DataFrame:
    """(gram, context, n) of all n-grams up to `longest` symbols, counted some texts at a time before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, ids, bounds in word_pieces(batch, 1 << 20):
                grams, _, places = named(ids, bounds)
                for n in range(longest):
                    names, first, seen = np.unique(grams[n][places], return_index=True, return_counts=True)
                    context = grams[n - 1][places[first] - 1] if n else np.full(len(names), NOTHING)
                    yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(context.view(np.int64)), pa.array(seen)], ["gram", "context", "n"])

    return texts.mapInArrow(count, "gram long, context long, n long").groupBy("gram", "context").agg(F.sum("n").alias("n"))


def with_followers(counts: DataFrame) -> DataFrame:
    """(gram, seen, followed, kinds) of all n-grams and contexts but the empty one: a whole model as one table."""
    none = F.lit(0).cast("long")
    grams = counts.select("gram", F.col("n").alias("seen"), none.alias("followed"), none.alias("kinds"))
    contexts = counts.where(F.col("context") != int(NOTHING)).groupBy("context").agg(F.sum("n").alias("followed"), F.count("*").alias("kinds"))
    both = grams.unionByName(contexts.select(F.col("context").alias("gram"), none.alias("seen"), "followed", "kinds"))
    return both.groupBy("gram").agg(*(F.sum(c).alias(c) for c in ("seen", "followed", "kinds")))


def packed(values: np.ndarray) -> bytes:
    """64-bit values as eight runs of bytes, of which the high ones of sorted or small values compress to little."""
    return np.ascontiguousarray(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T).tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def part_of(names: np.ndarray, parts: int) -> np.ndarray:
    """Which of `parts` equal ranges of names each name is in."""
    return ((names >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


Pieces = list[tuple[list[np.ndarray], np.ndarray, np.ndarray]]


def learned(chunk: pa.Table) -> Pieces:
    """Names of n-grams, places of tokens, and which of these are in training texts, some texts at a time."""
    pieces = []
    for batch in chunk.to_batches():
        training = ~batch["held_out"].to_numpy(zero_copy_only=False).astype(bool)
        for low, high, ids, bounds in word_pieces(batch):
            grams, _, places = named(ids, bounds)
            pieces.append((grams, places, np.repeat(training[low:high], np.diff(bounds) + 1)))
    return pieces


def own_grams(pieces: Pieces, parts: int = 1, wanted: range = range(1)) -> tuple[np.ndarray, np.ndarray]:
    """Sorted names of a chunk's n-grams and contexts in the wanted parts, and how often each is in its training texts.

    A context is followed as often as it is seen, since each text ends with a token that nothing follows.
    """
    names, seen = [], []
    for grams, places, training in pieces:
        first = grams[0][places - 1] == START
        for n, of_length in enumerate(grams, 1):
            at = np.concatenate([places, places[first] - 1]) if n < ORDER else places
            known = np.concatenate([training, training[first]]) if n < ORDER else training
            found = of_length[at]
            if parts > 1:
                part = part_of(found, parts)
                here = (part >= wanted.start) & (part < wanted.stop)
                found, known = found[here], known[here]
            names.append(found)
            seen.append(found[known])
    own = distinct(np.concatenate(names))
    known, times = np.unique(np.concatenate(seen), return_counts=True)
    count = np.zeros(len(own), np.int64)
    count[np.searchsorted(own, known)] = times
    return own, count


def own_contexts(pieces: Pieces, mine: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted names of a chunk's contexts, and how many n-grams each begins among those named in `mine` (sorted)."""
    contexts, begun, names = [], [], []
    for grams, places, training in pieces:
        for n in range(1, ORDER):
            context = grams[n - 1][places - 1]
            contexts.append(context)
            if mine is not None:
                names.append(grams[n][places[training]])
                begun.append(context[training])
    own = distinct(np.concatenate(contexts))
    count = np.zeros(len(own), np.int64)
    if mine is not None and len(mine):
        names, first = np.unique(np.concatenate(names), return_index=True)
        at = np.minimum(np.searchsorted(mine, names), len(mine) - 1)
        known, times = np.unique(np.concatenate(begun)[first[mine[at] == names]], return_counts=True)
        count[np.searchsorted(own, known)] = times
    return own, count


def asked(chunk: int, names: np.ndarray, n: np.ndarray, parts: int) -> pa.Table:
    """A row for each part with some of the sorted names."""
    part, first = np.unique(part_of(names, parts), return_index=True)
    ranges = list(zip(first, [*first[1:], len(names)]))
    return pa.table({
        "chunk": pa.array(np.full(len(part), chunk)), "part": pa.array(part),
        "names": pa.array([packed(names[a:b]) for a, b in ranges], pa.binary()), "n": pa.array([packed(n[a:b]) for a, b in ranges], pa.binary()),
    })


def add_up(rows: pa.Table) -> pa.Table:
    """For each name in a row twice the sum of its n over all rows, plus one in the first row where n isn't 0."""
    names = [unpacked(b) for b in rows["names"].to_pylist()]
    n = np.concatenate([unpacked(b) for b in rows["n"].to_pylist()]).astype(np.int64)
    different, of = np.unique(np.concatenate(names), return_inverse=True)
    found = 2 * np.bincount(of, n, len(different)).astype(np.int64)[of]
    counted = np.flatnonzero(n)[::-1]
    first = np.full(len(different), -1)
    first[of[counted]] = counted  # the last value set is that of the first row
    found[first[first >= 0]] += 1
    ends = np.cumsum([len(own) for own in names])[:-1]
    return pa.table({"chunk": rows["chunk"], "part": rows["part"], "found": pa.array([packed(own) for own in np.split(found, ends)], pa.binary())})


def sums(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Of a chunk's names in order: the sums, and which of them are the chunk's to report."""
    parts = rows.sort_by("part")["found"].to_pylist()
    found = np.concatenate([unpacked(b) for b in parts]).astype(np.int64) if parts else np.zeros(0, np.int64)
    return found >> 1, found & 1 == 1


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores texts (doc_id, text, held_out) by a model of those that aren't held out.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased; each text ends
    with one more token.  Returns doc, text_key, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (log10 probability by single token counts plus one) and score (log10
    probability by the automaton).  All unseen words are one event in both.  A null text is empty: it
    has the end token only.  If held_out is null, the text is used for training.
    """
    docs = keyed(docs, F.coalesce("held_out", F.lit(False)).alias("held_out"))
    total, kinds = count_grams(docs.where("not held_out").select("text"), 1).agg(F.sum("n"), F.count("*")).first()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0]
    train_tokens = total or 0
    everything = train_tokens + kinds + 1
    chunks = max(1, -(-(size or 0) // CHUNK_BYTES))
    each = -(-chunks // SLICES)
    parts = each * SLICES
    dealt = docs.withColumn("chunk", F.pmod(F.xxhash64("doc", "text_key"), F.lit(chunks))).groupBy("chunk")

    def ask(wanted: range):
        return lambda chunk: asked(chunk["chunk"][0].as_py(), *own_grams(learned(chunk), parts, wanted), parts)

    slices = [dealt.applyInArrow(ask(range(k, k + each)), ASKED_SQL) for k in range(0, parts, each)]
    seen = reduce(DataFrame.unionByName, [stored(s.groupBy("part").applyInArrow(add_up, FOUND_SQL)) for s in slices])

    def ask_kinds(chunk: pa.Table, seen: pa.Table) -> pa.Table:
        pieces, (_, mine) = learned(chunk), sums(seen)
        return asked(chunk["chunk"][0].as_py(), *own_contexts(pieces, own_grams(pieces)[0][mine]), parts)

    contexts = dealt.cogroup(seen.groupBy("chunk")).applyInArrow(ask_kinds, ASKED_SQL)
    followers = stored(contexts.groupBy("part").applyInArrow(add_up, FOUND_SQL))
    known = seen.withColumn("followers", F.lit(False)).unionByName(followers.withColumn("followers", F.lit(True)))

    def score(chunk: pa.Table, known: pa.Table) -> pa.Table:
        pieces = learned(chunk)
        names, _ = own_grams(pieces)
        seen, _ = sums(known.filter(pc.invert(known["followers"])))
        kinds = np.zeros(len(names), np.int64)
        kinds[np.searchsorted(names, own_contexts(pieces)[0])], _ = sums(known.filter(known["followers"]))
        del pieces
        model, parts = Counts(names, seen, seen, kinds), []
        for batch in chunk.to_batches():
            for low, high, ids, bounds in word_pieces(batch, PIECE_BYTES):
                n = np.diff(bounds) + 1
                grams, begin, places = named(ids, bounds)
                counts = model.among(grams[0])
                at, found = counts.find(grams[0][places])
                seen = np.where(found, counts.seen[at], 0) if len(counts.names) else np.zeros(len(places))
                automaton = build(grams, places, model, everything)
                lanes = -(-n // LANE)
                text = np.repeat(np.arange(len(n)), lanes)
                first = begin[text] + LANE * spread(np.zeros(len(n), np.int64), lanes)
                stop = np.minimum(first + LANE, begin[text] + n[text])
                state, weights = automaton.enter(grams, first - 1), np.zeros(len(text))
                for k in range(int((stop - first).max(initial=0))):
                    live = np.flatnonzero(first + k < stop)
                    state[live], more = automaton.step(state[live], grams[0][first[live] + k])
                    weights[live] += more

                def each(values: np.ndarray) -> np.ndarray:
                    return np.bincount(np.repeat(np.arange(len(n)), n), values, len(n))

                rows = batch.slice(low, high - low)
                parts.append({c: rows[c].to_numpy(zero_copy_only=False) for c in ("doc", "text_key", "held_out")} | {
                    "n_tokens": n, "n_known": each(seen > 0).astype(np.int64), "train_tokens": np.full(len(n), train_tokens),
                    "base_score": each(np.log10(seen + 1)) - n * np.log10(everything), "score": np.bincount(text, weights, len(n)),
                })
        return pa.Table.from_batches([columns(parts, SCORED)], SCORED)

    return dealt.cogroup(known.groupBy("chunk")).applyInArrow(score, SCORED_SQL)


def documents_by_probability(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of each document; the fold of an id is its CRC-32 modulo 7, and fold 2 is held out."""
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7
    docs = table(spark, folder, "documents").withColumn("held_out", fold == 2)
    return score_texts(docs).select(original_id(), "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
