"""Toxicity of texts whose words may be disguised.

Disguised words (`1d10t`, `i d i o t`, `idiooot`) are restored first: each sign of a word gives a few
letters that may be meant, a character language model says which string of them is likely, and Viterbi
decoding finds the best.  A text is then scored by the presence of word stems, with weights boosted on
labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import table

MEANT = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "li", "+": "t", "(": "c"}
FILLERS = "*.-_'~^"
SPACED = re.compile(r"(?<!\S)(?:[^\W_][ .*_-]){3,}[^\W_](?![^\s.,!?])")
# Two letters at least, and a sign inside the word, before it or after it that may stand for a letter.
DISGUISED = re.compile(r"(?=(?:.*[^\W\d_]){2})(?:.*[^\W_][*.\-_~^@$!|+(\d]+[^\W_]|[@$!|+(\d]+[^\W\d_]{2}|.*[^\W\d_]{2}[@$|+(\d]+$)")
DRAWN_OUT = re.compile(r"([^\W\d_])\1\1")
REPEATED = re.compile(r"(.)\1{3,}")
PREFIXES = (4, 5, 6, 8)
START, END = " ", " "
RATE = 0.3  # small steps share the weight among stems that occur together


@dataclass
class Letters:
    """Letter sequences of ordinary words: counts of three letters and of their first two."""

    triples: dict[str, int]
    pairs: dict[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        pairs: Counter[str] = Counter()
        for triple, n in self.triples.items():
            pairs[triple[:2]] += n
        self.pairs = dict(pairs)

    def cost(self, before: str, letter: str) -> float:
        return -math.log((self.triples.get(before + letter, 0) + 0.05) / (self.pairs.get(before, 0) + 5))

    def restore(self, word: str) -> str:
        """The likeliest plain word behind a disguised one."""
        paths: dict[str, tuple[float, tuple]] = {START * 2: (0.0, ())}
        previous = ""
        for sign in word:
            options = [(m, 1.0) for m in MEANT.get(sign, "")]
            if sign.isalpha():
                options.append((sign, 0.0))
            if sign in FILLERS or sign == previous:
                options.append(("", 0.5))
            best: dict[str, tuple[float, tuple]] = {}
            for before, (cost, way) in paths.items():
                for letter, change in options or [("", 4.0)]:
                    total = cost + change + (self.cost(before, letter) if letter else 0.0)
                    after = before[1] + letter if letter else before
                    if after not in best or total < best[after][0]:
                        best[after] = (total, (way, letter) if letter else way)
            paths, previous = best, sign
        _, _, way = min((cost + self.cost(before, END), before, way) for before, (cost, way) in paths.items())
        letters = []
        while way:
            way, letter = way
            letters.append(letter)
        return "".join(reversed(letters))


def tokens(text: str) -> set[str]:
    """Distinct words of a text in lower case, with letters standing apart joined."""
    text = text.lower()
    if SPACED.search(text):
        text += " " + " ".join(re.sub(r"[ .*_-]", "", m[0]) for m in SPACED.finditer(text))
    return set(text.split())


def stems(token: str, letters: Letters) -> tuple[str, ...]:
    """What of a word counts as evidence: its first letters, and all of it."""
    word = token.strip(".,;:!?\"'()[]{}%&*#$|<>")
    short = REPEATED.sub(r"\1\1\1", word)
    if DRAWN_OUT.search(short) if short.isalpha() else DISGUISED.match(short):
        word = letters.restore(short)
    if len(word) < 3:
        return ()
    return (word + END, *(word[:n] for n in PREFIXES if len(word) >= n))


@dataclass
class Model:
    letters: Letters
    bias: float
    weights: dict[str, float]

    def scorer(self) -> Callable[[str], float]:
        of = lru_cache(500_000)(lambda token: tuple(s for s in stems(token, self.letters) if s in self.weights))

        def score(text: str) -> float:
            found = {s for token in tokens(text) for s in of(token)}
            return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.bias + sum(self.weights[s] for s in sorted(found))))))

        return score


def boost(rows: Iterable[tuple[bool, list[str]]], rounds: int, least: float) -> tuple[float, dict[str, float]]:
    """Weights of stems by boosting: each round takes the stem that tells most of what is still unexplained."""
    labels, texts, names = [], [], {}
    for i, (label, found) in enumerate(rows):
        labels.append(1.0 if label else -1.0)
        texts += [(i, names.setdefault(s, len(names))) for s in found]
    y = np.array(labels)
    positive = float((y > 0).sum())
    bias = math.log((positive + 0.1) / (len(y) - positive + 0.9))
    if not texts:
        return bias, {}
    doc, stem = np.array(texts).T
    margin, weights, stem_names = np.full(len(y), bias / 2), np.zeros(len(names)), list(names)
    order = np.argsort(stem, kind="stable")
    bounds = np.searchsorted(stem[order], np.arange(len(names) + 1))
    for _ in range(rounds):
        w = np.minimum(np.exp(-y * margin), 10.0)
        good = np.bincount(stem, np.where(y[doc] > 0, w[doc], 0), len(names))
        bad = np.bincount(stem, np.where(y[doc] < 0, w[doc], 0), len(names))
        gain = np.where(good > bad, np.sqrt(good) - np.sqrt(bad), 0)
        pick = int(gain.argmax())
        if gain[pick] < least:
            break
        step = RATE * 0.5 * math.log((good[pick] + 0.05) / (bad[pick] + 0.05))
        weights[pick] += step
        margin[doc[order[bounds[pick] : bounds[pick + 1]]]] += step
    return bias, {stem_names[k]: 2 * float(weights[k]) for k in np.flatnonzero(weights)}


def train(docs: DataFrame, labels: DataFrame, most_texts: int = 10_000, most_stems: int = 2_000, rounds: int = 400) -> Model:
    """Learns from labelled documents (labels: doc_id, toxic).

    At most `most_texts` documents are used, chosen by a hash of their id, and of their stems the
    `most_stems` that lean most to toxic texts.  An id labelled both ways counts as toxic.  The letters
    of ordinary words are learned from all documents.
    """
    sample = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_texts)
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(sample), "doc_id").select((F.col("toxic") > 0).alias("toxic"), "text")

    def triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for word, n in Counter(w for t in batch["text"].to_pylist() for w in t.lower().split()).items():
                word = word.strip(".,;:!?")
                if word.isalpha():
                    word = START * 2 + word + END
                    for i in range(len(word) - 2):
                        found[word[i : i + 3]] += n
            yield pa.RecordBatch.from_pydict({"triple": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())})

    counts = docs.select("text").where("text is not null").mapInArrow(triples, "triple string, n long").groupBy("triple").agg(F.sum("n").alias("n")).toArrow()
    letters = Letters(dict(zip(counts["triple"].to_pylist(), counts["n"].to_pylist())))

    def evidence(chosen: frozenset[str] | None) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            of = lru_cache(500_000)(lambda token: tuple(s for s in stems(token, letters) if chosen is None or s in chosen))
            for batch in batches:
                found = [sorted({s for t in tokens(text) for s in of(t)}) for text in batch["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(found, pa.list_(pa.string()))], ["toxic", "stems"])

        return texts.mapInArrow(find, "toxic boolean, stems array<string>")

    good, bad = F.sum(F.col("toxic").cast("long")), F.sum((~F.col("toxic")).cast("long"))
    leaning = evidence(None).select("toxic", F.explode("stems").alias("stem")).groupBy("stem").agg(good.alias("good"), bad.alias("bad"))
    leaning = leaning.where("good >= 2 and good > bad").orderBy(F.desc(F.sqrt("good") - F.sqrt("bad")), "stem").limit(most_stems)
    rows = evidence(frozenset(r.stem for r in leaning.select("stem").collect())).collect()
    return Model(letters, *boost(sorted((r.toxic, r.stems) for r in rows), rounds, least=0.5))


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Adds score (0 to 1, higher for toxic texts); a null or empty text has only the share of toxic texts against it."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = shared.value.scorer()
        for batch in batches:
            scores = pa.array([of(t or "") for t in batch["text"].to_pylist()], pa.float64())
            kept = [c for c in batch.schema.names if c != "score"]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), scores], [*kept, "score"])

    return docs.mapInArrow(score, docs.drop("score").withColumn("score", F.lit(0.0)).schema)


def remainder(column: str, divisor: int) -> Column:
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % divisor


def train_on_folds(spark: SparkSession, docs: DataFrame, folder: str) -> Model:
    """A model from the labels of four of five folds; the fold of an id is its CRC-32 modulo 5."""
    return train(docs, table(spark, folder, "labels").where(remainder("doc_id", 5) != 0))


def documents_by_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; held_out marks the fold that no training saw."""
    docs = table(spark, folder, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    scored = score_toxicity(docs, train_on_folds(spark, docs, folder))
    return scored.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
