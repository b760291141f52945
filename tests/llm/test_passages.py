"""Cutting of repeated passages, and the whole preparation of documents."""

import numpy as np
import pytest

import corpus_pipeline
from tillroll.llm.common import stored, table
from tillroll.llm.passages import cut_passages

SCHEMA = "doc_id long, doc string, row string, score int, name string, spans string, text string"


def some_words(rng, n):
    return " ".join(f"w{i}" for i in rng.integers(0, 5000, n))


@pytest.mark.parametrize("length", [3, 5])
def test_words_of_earlier_sequences_go(spark, length):
    rng = np.random.default_rng(3)
    texts = ["".join(rng.choice(["a", "b", "c d e f g"]) + rng.choice([" ", "\n", "  "]) for _ in range(rng.integers(0, 15))) for _ in range(150)]
    texts += [None, "", " "]
    docs = spark.createDataFrame([(i, "x", "y", i, None, None, t) for i, t in enumerate(texts)], SCHEMA).repartition(4)
    found = sorted(cut_passages(docs, length, gram=2).collect(), key=lambda r: r.row.doc_id)
    seen = set()
    for r, text in zip(found, texts, strict=True):
        words = (text or "").split()
        windows = [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
        gone = {i + j for i, w in enumerate(windows) if w in seen for j in range(length)}
        seen |= set(windows)
        assert (r.n_words, r.n_removed) == (len(words), len(gone)) and r.row.score == r.row.doc_id
        assert (r.kept or "").split() == [w for i, w in enumerate(words) if i not in gone]
        assert gone or r.kept == text


def test_one_copy_of_a_passage_stays_and_line_breaks_too(spark):
    rng = np.random.default_rng(4)
    passage = some_words(rng, 52)
    own = [some_words(rng, 100) for _ in range(4)]
    docs = spark.createDataFrame([(i, f"{own[i]}\n\n{passage}\n{own[i + 1][:40]}") for i in range(3)], "doc_id long, text string")
    left = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert left == {0: f"{own[0]}\n\n{passage}\n{own[1][:40]}"} | {i: f"{own[i]}\n\n\n{own[i + 1][:40]}" for i in (1, 2)}


def test_stages_return_columns_of_any_name_unchanged(spark, sf0001):
    rng = np.random.default_rng(5)
    benchmark = table(spark, sf0001, "benchmark").first().text
    texts = [some_words(rng, 80), some_words(rng, 80), None, "", benchmark]
    rows = [(i, "a", "b", 7, "c", "d", t) for i, t in enumerate(texts)] + [(None, *["e"] * 2, None, "f", None, some_words(rng, 60))]
    docs = spark.createDataFrame(rows, SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, sf0001))
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert sorted(map(repr, docs.collect())) == sorted(map(repr, spark.createDataFrame([r for r in rows if r[0] != 4], SCHEMA).collect()))
    nothing = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, sf0001).count() == 0


def test_all_stages_run_on_whole_tables(spark, sf0001):
    found = corpus_pipeline.run(spark, sf0001)
    assert found.columns == ["doc_id", "ids"]
    assert 0 < found.count() < table(spark, sf0001, "documents").count()
