"""Search, encoding, repetition, similarity, scoring and extraction on small rows built here."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm import contamination, language_model, main_text, near_copies, repetition, tokens, toxicity, url_lists
from tillroll.llm.common import keyed, stored, table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


@pytest.fixture(scope="module")
def odd_texts():
    rng = np.random.default_rng(2)
    parts = ["a", "be", "B c", "ü x", "zz-top a be c d e f g", "a a a a a a a a a a a", "Ça va", "x 1 2 3 4 5 6 7 8 9 0 1"]
    gaps = [" ", ".", "\n", "--", "", " a "]
    return ["".join(rng.choice(parts) + rng.choice(gaps) for _ in range(rng.integers(0, 12))) for _ in range(200)] + [None, "", "..."]


@pytest.mark.parametrize("block_bytes", [64 << 20, 40])
def test_benchmark_windows_are_found_exactly(spark, odd_texts, block_bytes):
    items = [(1, "a be"), (2, "ü"), (3, "a " * 12), (4, "x 1 2 3 4 5 6 7 8 9 0 1 x"), (5, None), (6, "--"), (7, "va x 1 2 3 4 5 6 7 8 9 0"), (1, "top")]
    def fold(text):
        return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for i, text in items:
        w = fold(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(str(i))
    found = contamination.find_contamination(documents(spark, odd_texts), spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes)
    for r in found.collect():
        w, hit, ids = fold(odd_texts[r.doc_id]), set(), set()
        for size in {len(p) for p in windows}:
            for k in range(len(w) - size + 1):
                if here := windows.get(tuple(w[k : k + size])):
                    hit |= set(range(k, k + size))
                    ids |= here
        assert (r.n_words, set(r.hit_words), set(r["items"])) == (len(w), hit, ids)


def test_pieces_of_long_texts_encode_like_the_whole(spark, odd_texts):
    bpe = tokens.encoding(tokens.read_ranks(spark))
    for text in ["a  b\n c   d\n\n" * 50 + "   ", "x" * 500, " " * 400 + "a b 1 2'll don't " * 20, "é ü  a b  c <|endoftext|> " * 50]:
        for size in (1, 3, 17):
            assert [i for p in tokens.pieces(text, size) for i in bpe.encode_ordinary(p)] == bpe.encode_ordinary(text)
    for r in tokens.encode_texts(documents(spark, odd_texts), tokens.read_ranks(spark)).collect():
        assert bytes(r.decoded).decode() == (odd_texts[r.doc_id] or "")


def test_repeated_words_equal_a_count_of_windows(spark, odd_texts):
    for r in repetition.repetition(documents(spark, odd_texts), least=3).collect():
        w = (odd_texts[r.doc_id] or "").split()
        seen = Counter(tuple(w[k : k + 3]) for k in range(len(w) - 2))
        assert r.n_repeat_words == len({k + j for k in range(len(w) - 2) if seen[tuple(w[k : k + 3])] > 1 for j in range(3)})


def test_near_copies_share_a_class(spark):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(2000)]
    base = list(rng.choice(words, 200))
    changed = [[*base[:k], "new", *base[k + 1 :]] for k in (20, 90, 150)]
    texts = [" ".join(t) for t in (base, *changed, base, rng.choice(words, 200))] + ["one two", "One  two", None, ""]
    found = {r.doc: r for r in near_copies.near_copies(documents(spark, texts)).collect()}
    assert [found[i].class_id for i in range(len(texts))] == [0, 0, 0, 0, 0, 5, 6, 6, 8, 9]
    assert [i for i in found if found[i].stays] and sum(r.stays for r in found.values()) == 5


def similar_pairs(texts, size=5, threshold=0.8):
    sets = [{tuple(w[k : k + size]) for k in range(len(w) - size + 1)} for w in map(str.split, texts)]
    return {(i, j) for i in range(len(sets)) for j in range(i) if len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j])}


def test_links_between_copies_of_one_text_are_counted(spark):
    rng = np.random.default_rng(8)
    base = [f"w{i}" for i in rng.integers(0, 5000, 300)]
    texts = [" ".join(base)] + [" ".join(f"new{i}" if k in places else w for k, w in enumerate(base)) for i, places in enumerate(rng.integers(0, 300, (60, 3)))]
    links = Counter(i for pair in similar_pairs(texts) for i in pair)
    assert 1000 < links.total() / 2
    docs = documents(spark, texts)
    found = near_copies.near_copies(docs).collect()
    assert sum(r.n_links for r in found) >= 0.995 * links.total() and all(r.n_links <= links[r.doc] for r in found)
    assert {r.class_id for r in found} == {0}
    keyed_docs = keyed(docs)
    buckets = keyed_docs.select(F.explode(F.array(F.lit(1), F.lit(2)).cast("array<long>")).alias("band"), F.struct("doc", "text_key").alias("owner"))
    in_blocks = near_copies.link(buckets.where("band = 1 or owner.doc < 40"), keyed_docs, 5, 0.8, block=9)
    assert {r.doc: r.n for r in in_blocks.groupBy("owner.doc").agg(F.sum("n_links").alias("n")).collect()} == links


def test_copies_that_meet_once_among_unlike_texts_are_linked(spark):
    rng = np.random.default_rng(9)
    texts = [" ".join(f"w{i}" for i in rng.integers(0, 5000, 100)) for _ in range(30)]
    docs = keyed(documents(spark, [*texts, texts[11] + " more", texts[23] + " more"]))
    bucket = docs.select(F.lit(1).cast("long").alias("band"), F.struct("doc", "text_key").alias("owner"))
    found = near_copies.link(bucket, docs, 5, 0.8).collect()
    assert {(r.owner.doc, r.n_links) for r in found} == {(11, 1), (23, 1), (30, 1), (31, 1)}


def test_one_of_repeated_rows_stays_whole(spark):
    rng = np.random.default_rng(10)
    one, other = (" ".join(f"w{i}" for i in rng.integers(0, 5000, 200)) for _ in range(2))
    rows = [(1, one), (1, one), (None, other), (None, other), (2, "short"), (3, None)]
    docs = spark.createDataFrame([(i, text, len(text or "")) for i, text in rows], "doc_id long, text string, n_chars int")
    assert near_copies.near_copies(docs).count() == len(rows)
    left = stored(corpus_pipeline.drop_near_copies(spark, docs, ""))
    left = corpus_pipeline.cut_repeated_passages(spark, left, "").collect()
    assert Counter((r.doc_id, r.text or None) for r in left) == Counter(set(rows))


def test_bands_reach_the_wanted_recall():
    bands, rows = near_copies.choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999


def test_probabilities_of_all_symbols_add_up_to_one(spark):
    rng = np.random.default_rng(4)
    texts = [" ".join(map(str, rng.integers(1, 9, rng.integers(1, 30)))) for _ in range(40)]
    counts = language_model.count_grams(documents(spark, texts).select("text"))
    rows = counts.where("context = 0").toPandas()
    batch = pa.RecordBatch.from_pydict({"text": [*texts, "unseen"]})
    (_, _, ids, bounds), = language_model.word_pieces(batch)
    grams, _, places = language_model.named(ids, bounds)
    known = language_model.Counts.of(language_model.with_followers(counts).toArrow())
    model = language_model.build(grams, places, known, rows.n.sum() + len(rows) + 1)
    everything = np.unique(grams[0][places])
    assert len(everything) == len(rows) + 1 and len(model.states) > 50
    for state in range(len(model.states)):
        _, score = model.step(np.full(len(everything), state), everything)
        assert (10**score).sum() == pytest.approx(1)


def test_scores_use_all_words_and_word_sequences(spark):
    rng = np.random.default_rng(6)
    texts = [" ".join(f"w{i}" for i in rng.permutation(6000)[:900]) for _ in range(12)]
    texts += [*texts[:3], texts[0][:2000] + " never seen " + texts[1][:2000], "w1"]
    held_out = [i >= 12 for i in range(len(texts))]
    seen, after = Counter(), {}
    for text, out in zip(texts, held_out):
        w = ["<", "<", *text.split(), ">"]
        for k in range(2, len(w)):
            for n in range(0 if out else 3):
                seen[tuple(w[k - n : k + 1])] += 1
                after.setdefault(tuple(w[k - n : k]), Counter())[w[k]] += 1
    everything = after[()].total() + len(after[()]) + 1

    def chance(context, word):
        if not context:
            return (seen[word,] + 1) / everything
        lower, next_ = chance(context[1:], word), after.get(context)
        return lower if not next_ else (max(next_[word] - 0.75, 0) + 0.75 * len(next_) * lower) / next_.total()

    rows = [(i, *r) for i, r in enumerate(zip(texts, held_out))]
    found = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()
    assert len(found) == len(texts)
    for r in found:
        w = ["<", "<", *texts[r.doc].split(), ">"]
        assert r.score == pytest.approx(sum(np.log10(chance(tuple(w[k - 2 : k]), w[k])) for k in range(2, len(w))))


def test_chunks_learn_the_counts_of_all_texts(spark, monkeypatch):
    rng = np.random.default_rng(11)
    texts = [" ".join(f"w{i}" for i in rng.zipf(1.5, 60) % 50) for _ in range(40)]
    docs = spark.createDataFrame([(i, text, i % 5 == 0) for i, text in enumerate(texts)], "doc_id long, text string, held_out boolean")
    whole = {r.doc: r.score for r in language_model.score_texts(docs).collect()}
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 1000)
    assert {r.doc: r.score for r in language_model.score_texts(docs).collect()} == pytest.approx(whole)


def test_sorted_names_take_less_than_their_64_bits_on_the_way():
    names = np.sort(np.random.default_rng(12).integers(1 << 64, size=100_000, dtype=np.uint64))
    rows = pa.concat_tables([language_model.asked(chunk, names, np.full(len(names), chunk), 4) for chunk in (0, 1, 2)])
    assert len(pa.compress(rows["names"][0].as_py(), "lz4", asbytes=True)) < 7 * len(names) / 4
    found = language_model.add_up(rows)
    for chunk in (0, 1, 2):
        total, first = language_model.sums(found.filter(pa.array(np.repeat([0, 1, 2], 4) == chunk)))
        assert (total == 3).all() and (first == (chunk == 1)).all()


def test_held_out_texts_are_likelier_than_by_single_counts(spark, sf001):
    scored = language_model.documents_by_probability(spark, sf001).where("held_out").toPandas()
    assert scored.score.sum() > scored.base_score.sum()


def test_empty_documents_are_scored(spark):
    docs = spark.createDataFrame([(1, None, False), (2, "", True), (3, "a b", None)], "doc_id long, text string, held_out boolean")
    found = {r.doc: r for r in language_model.score_texts(docs).collect()}
    assert [(found[i].n_tokens, found[i].n_known) for i in (1, 2, 3)] == [(1, 1), (1, 1), (3, 3)]


def test_toxic_texts_are_told_apart_on_held_out_rows(spark, sf001):
    labels = table(spark, sf001, "labels").where("toxic is not null")
    found = toxicity.documents_by_toxicity(spark, sf001).where("held_out").join(labels, "doc_id").toPandas()
    assert (found.predicted == found.toxic).mean() > 0.9


def test_disguised_words_are_restored():
    # Invented insults in disguise, made up for this test.
    triples = Counter(w[i : i + 3] for w in ["  idiot ", "  moron ", "  clown "] * 50 for i in range(len(w) - 2))
    letters = toxicity.Letters(triples)
    assert [toxicity.stems(w, letters)[0].strip() for w in ("1d10t", "i.d.i.o.t", "idiooot", "m0r0n", "cl0wn!")] == ["idiot", "idiot", "idiot", "moron", "clown"]
    assert "idiot" in toxicity.tokens("you i d i o t")


def test_stretched_words_are_restored_by_the_letters_of_all_documents(spark):
    # Texts and insults made up for this test; only the first two documents have a label.
    docs = documents(spark, ["you idiot", "good day", "idiot moron clown"])
    letters = toxicity.train(docs, spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, toxic int")).letters
    assert letters.triples["mor"] == 1 and letters.triples["idi"] == 2
    letters = toxicity.Letters({triple: 50 * n for triple, n in letters.triples.items()})
    assert [toxicity.stems(w, letters)[0].strip() for w in ("idi" + "o" * 60 + "t", "m0r" + "0" * 50 + "n")] == ["idiot", "moron"]


PAGE = """<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><li><a href=x>Home</a></li></nav>
<article><h1>A &amp; B</h1><p>First  text
of the page.<p>Second <b>text</b> of the page.</article><footer>&copy; Some owner</footer>"""


def test_main_text_leaves_out_what_surrounds_it(spark):
    pages = spark.createDataFrame([(i, "u", PAGE) for i in range(30)] + [(30, "u", None), (31, None, "")], "page_id long, url string, html string")
    found = main_text.extract_text(pages, main_text.train(pages)).orderBy("page_id").collect()
    assert found[0].text == "A & B\n\nFirst text of the page.\n\nSecond text of the page."
    assert [r.text for r in found[30:]] == ["", ""]


@pytest.mark.parametrize("start", [
    "<head><title>t</title><body>", "<head><meta charset=utf-8><title>t</title>", "<head><noscript><img src=x></noscript></head><body>",
    "<head><title>t</title></head><body><svg/>", "<body><svg><path/></svg>",
])
def test_text_after_hidden_elements_is_kept(start):
    assert [b.text for b in main_text.blocks(f"<html>{start}<p>First.</p><p>Second.</p></html>")] == ["First.", "Second."]
    assert [b.text for b in main_text.blocks(f"{start}Bare text")] == ["Bare text"]


def test_training_reads_pages_to_their_end():
    page = f"<body><article>{'<p>Some words.' * 100}</article><footer class=colophon>Some owner</footer>"
    known = main_text.labelled([page])
    assert len(known[0]) == 101 and any(".colophon" in signs and not main for signs, main in known[0])
    assert main_text.fit(known).label(main_text.blocks(page)) == [True] * 100 + [False]


def test_lists_count_as_they_stood_at_the_time(spark):
    entries = spark.sql("""SELECT * FROM VALUES ('spam', 'Bad.example', true, timestamp'2024-01-10'), ('spam', 'bad.example', false, timestamp'2024-02-01'),
        ('ads', 'x.bad.example', true, timestamp'2024-01-20'), ('ads', null, true, timestamp'2024-01-01') AS t(list, domain, listed, at)""")
    captures = spark.sql("""SELECT * FROM VALUES (1, 'http://bad.example/a', timestamp'2024-01-09'), (2, 'https://u@X.BAD.example:80/a', timestamp'2024-01-25'),
        (3, 'http://x.bad.example', timestamp'2024-02-01'), (4, 'http://notbad.example', timestamp'2024-01-25'), (5, null, timestamp'2024-01-25'),
        (6, 'http://bad.example', null) AS t(page_id, url, fetched_at)""")
    found = {r.page_id: r.lists for r in url_lists.listed_when_fetched(captures, entries).collect()}
    assert found == {1: [], 2: ["ads", "spam"], 3: ["ads"], 4: [], 5: [], 6: []}


def test_very_long_white_space_and_words_encode(spark):
    bpe = tokens.encoding(tokens.read_ranks(spark))
    for unit in (" ", "\n \t", "x", "a  b\n"):
        text = unit * 100_000 + "end"
        assert tokens.token_ids(bpe, text).tolist() == bpe.encode_ordinary(text)
    texts = [" " * 1_500_000, None, "x " * 10]
    found = tokens.encode_texts(documents(spark, texts), tokens.read_ranks(spark)).collect()
    assert [bytes(r.decoded).decode() for r in sorted(found)] == [t or "" for t in texts]


def test_repeated_rows_keep_their_own_benchmark_hits(spark):
    items = spark.createDataFrame([(1, "a b c"), (2, "d e f"), (3, "g h i")], "item_id int, text string")
    rows = [(1, "a b c x"), (1, "d e f x"), (1, "a b c x"), (None, "g h i x"), (None, None)]
    for block_bytes in (100, 5):
        found = contamination.find_contamination(spark.createDataFrame(rows, "doc_id long, text string"), items, block_bytes=block_bytes).collect()
        assert Counter((r.doc_id, *r["items"]) for r in found) == Counter([(1, "1"), (1, "2"), (1, "1"), (None, "3"), (None,)])
