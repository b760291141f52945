"""Removal of repeated passages against plain counting of all windows, on small texts with odd rows."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from tillroll.llm.byte_repeats import remove_repeated_bytes
from tillroll.llm.word_repeats import remove_repeated_words


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(1)
    parts = ["".join(rng.choice(list("ab "), n)) for n in rng.integers(5, 90, 12)] + ["ab" * 40, "a" * 70, "é" * 30]
    return ["".join(rng.choice(parts, rng.integers(0, 6))) for _ in range(300)] + [None, "", "  ", "a"]


def documents(spark, texts):
    # Columns named like the operators' own must not disturb them.
    rows = [(i, t, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, start int").repartition(5)


def without_repeated_bytes(texts, length):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + length] for b in raw for i in range(len(b) - length + 1))
    for b in raw:
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                gone[i : i + length] = True
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        kept = bytes(x for x, g in zip(b, gone) if not g)
        yield len(b), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()


def test_bytes_of_strings_found_elsewhere_go(spark, texts):
    found = remove_repeated_bytes(documents(spark, texts), length=40, gram=24).orderBy("row.doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found] == list(without_repeated_bytes(texts, 40))


def test_earlier_documents_keep_their_words(spark, texts):
    length, first = 5, {}
    for i, t in enumerate(texts):
        w = (t or "").split()
        for k in range(len(w) - length + 1):
            first.setdefault(tuple(w[k : k + length]), i)
    expected = []
    for i, t in enumerate(texts):
        w = (t or "").split()
        gone = {k + j for k in range(len(w) - length + 1) if first[tuple(w[k : k + length])] < i for j in range(length)}
        expected.append((len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    # A small group size makes prefixes grow and the most frequent sequences leave the trees.
    found = remove_repeated_words(documents(spark, texts), length=length, gram=2, group_size=20).orderBy("doc").collect()
    assert [(r.n_words, r.n_removed, r.kept) for r in found] == expected


def test_repeated_rows_and_missing_ids(spark):
    long = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, long), (1, long), (None, long), (None, None)], "doc_id long, text string")
    words = sorted((r.doc, r.n_removed) for r in remove_repeated_words(docs).collect())
    assert [n for _, n in words] == [0, 0, 0, 30] or [n for _, n in words] == [0, 0, 30, 0]
    assert sorted(r.n_removed for r in remove_repeated_bytes(docs, 40, 24).collect()) == [0, len(long), len(long), len(long)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_bytes(docs).count() == 0
    assert remove_repeated_words(docs).count() == 0
