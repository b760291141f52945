"""Fill-in-the-middle examples against cuts by a regular expression."""

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm.middle_filling import MARKS, SkipList, move_middles, restored

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def test_skip_list_sums_widths_up_to_any_unit():
    rng = np.random.default_rng(1)
    for n in (0, 1, 4, 5, 1000):
        widths = rng.integers(1, 9, n)
        ranks = np.arange(n + 1)
        assert (SkipList(widths).chars_before(ranks) == np.concatenate([[0], np.cumsum(widths)])).all()


def test_examples_are_cut_between_units_and_can_be_restored(spark):
    rng = np.random.default_rng(2)
    parts = ["a", " b", "ü€ ", "\n\n", "\t", "<S", ">", "<P", " 𝄞x", " "]
    texts = ["".join(rng.choice(parts, rng.integers(0, 30))) for _ in range(400)] + [None, "", "  ", "a <M> b", "wort " * 300_000]
    rows = [(i if i else None, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int").repartition(3)
    made = move_middles(docs).withColumn("restored", restored(F.col("output"), F.col("form"))).collect()
    assert len(made) == len(texts) and {r.form for r in made} == {"plain", "psm", "spm"}
    for r in made:
        text = texts[r.doc_id or 0] or ""
        units = UNIT.findall(text)
        digest = hashlib.sha256(f"42:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        first, second, third, fourth = (int(digest[8 * k : 8 * k + 8], 16) for k in range(4))
        low, high = sorted((first % (len(units) + 1), second % (len(units) + 1)))
        prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, low), (low, high), (high, None)))
        form = "plain" if not text or any(m in text for m in MARKS) or third % 100 >= 50 else "spm" if fourth % 100 < 80 else "psm"
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        sizes = (None, None) if form == "plain" else (len(prefix), len(middle))
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.restored) == (len(units), form, *sizes, output, text)


def test_no_documents_no_examples(spark):
    assert move_middles(spark.createDataFrame([], "doc_id long, text string")).collect() == []
