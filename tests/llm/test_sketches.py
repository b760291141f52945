"""Groups by HyperMinHash sketches against a comparison of all pairs."""

import numpy as np
import pytest

from tillroll.llm import near_copies, sketches
from tillroll.llm.common import NO_ID, stored


def smallest_reachable(texts, gram=5, percent=85):
    words = [(t or "").lower().split() for t in texts]
    sets = [{tuple(w[k : k + gram]) for k in range(max(1, len(w) - gram + 1))} if w else set() for w in words]
    first = list(range(len(texts)))
    for _ in texts:
        before = list(first)
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    first[a] = first[b] = min(first[a], first[b])
        if first == before:
            return [len(s) for s in sets], first


@pytest.mark.parametrize("block", [3, 400])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(sketches, "BLOCK", block)
    rng = np.random.default_rng(6)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = []
    for size in (3, 8, 40, 300):
        base = list(rng.choice(vocabulary, size))
        for changes in [0, 0, 1, 1, 1, 2, 2, 3, 4]:  # chains of copies, and copies beyond the threshold
            copy = list(base)
            for at in rng.integers(0, size, changes):
                copy[at] = rng.choice(vocabulary)
            texts.append(" ".join(copy).upper() if len(texts) % 2 else "  ".join(copy))
            base = copy if size == 300 else base
    texts += [None, "", " \n", "one", "ONE", "a a a a a a a", "a a a a a a", "ü"]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, size string, first int")
    sizes, first = smallest_reachable(texts)
    found = {r.doc: r for r in sketches.near_copy_groups(docs.repartition(3)).collect()}
    assert [(found[i].size, found[i].first) for i in range(len(texts))] == list(zip(sizes, first))


def test_repeated_rows_and_missing_ids_stay_rows(spark):
    rows = [(1, "one two"), (1, "one two"), (None, "one two"), (None, None)]
    found = sketches.near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc, r.size, r.first) for r in found.collect()) == [(1, 1, 1), (1, 1, 1), (NO_ID, 0, NO_ID), (NO_ID, 1, 1)]
    assert sketches.near_copy_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_no_table_is_gathered_in_the_driver(spark, monkeypatch):
    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    def planned(df):
        plans.append(plan(df))
        return stored(df)

    plans = []
    for module in (near_copies, sketches):
        monkeypatch.setattr(module, "stored", planned)
    rows = [(i, "one two three four five six seven " * (i % 3 + 1)) for i in range(9)]
    plans.append(plan(sketches.near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string"))))
    assert len(plans) > 10 and not any("BroadcastExchange" in p for p in plans)


def test_unlike_sets_agree_as_often_as_expected_by_chance():
    ids = np.random.default_rng(7).integers(1 << 62, size=600_000, dtype=np.uint64)
    found = sketches.registers(ids, np.arange(0, 600_001, 10_000), 2048)
    equal = sum(((a == b) & (a > 0)).mean() for k, a in enumerate(found) for b in found[:k]) / (60 * 59 / 2)
    assert 0.8 < equal / sketches.chance(np.full(2, 10_000), 2048)[0, 1] < 1.2
