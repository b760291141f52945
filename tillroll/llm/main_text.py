"""Main text of web pages, by a linear-chain conditional random field over a page's leaf blocks.

A block is described by the tags and class names around it and by its text.  The field weighs these
signs together with the habit of neighbouring blocks to be of one kind, and Viterbi decoding finds the
likeliest labelling of a whole page.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import table

HIDDEN = {"script", "style", "head", "title", "template", "noscript", "select", "textarea", "svg", "iframe", "object"}
IN_HEAD = {"html", "head", "base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "button", "input",
}
CLOSES_ITSELF = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
# What surrounds text of no interest, and what surrounds articles: tags, and class names after a dot.
AROUND = [
    "nav", "nav .menu", "div .menu", "div .navbar", "ul .navigation", "header", "div .header", "div .masthead", "footer", "div .footer",
    "aside", "div .sidebar", "div .widget", "div .related", "div .cookie .notice", "div .banner", "div .notice", "div .alert", "div .ad",
    "div .ads", "div .advert", "div .advertisement", "div .sponsored", "div .promo", "form", "form .newsletter", "div .subscribe",
    "section .comments", "div .comments", "div .comment", "ol .comment .list", "div .replies", "div .share", "div .social", "div .breadcrumb",
]
ARTICLES = ["article", "main", "main article", "div .content", "div .article", "div .post", "div .entry .content", "section .story", "div .article .body", "div"]


@dataclass
class Block:
    text: str
    around: tuple[str, ...]
    linked: int

    def signs(self) -> list[str]:
        words = len(self.text.split())
        return [
            "any", *sorted(set(self.around)), f"words {min(words.bit_length(), 7)}", f"linked {self.linked * 3 // max(len(self.text), 1)}",
            f"ends {self.text[-1:] in '.!?:'}", f"sign {self.text[:1] in '©®™|'}",
        ]


class Blocks(HTMLParser):
    """Splits a page into leaf blocks; broken and cut-off markup ends where the page does."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.found: list[Block] = []
        self.parts: list[str] = []
        self.linked = 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.found.append(Block(text, tuple(s for _, signs in self.open for s in signs), self.linked))
        self.parts, self.linked = [], 0

    def end_head(self) -> None:
        """Closes a head that has no end tag, which HTML allows to leave out."""
        for k, (tag, _) in enumerate(self.open):
            if tag == "head":
                del self.open[k:]
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or (self.open and self.open[-1][0] == "head" and tag not in IN_HEAD):
            self.end_head()
        if tag not in INLINE:
            self.flush()
        elif tag == "br":
            self.parts.append(" ")
        if tag in CLOSES_ITSELF:
            for k in range(len(self.open) - 1, -1, -1):
                if self.open[k][0] == tag:
                    del self.open[k:]
                elif self.open[k][0] in INLINE:
                    continue
                break
        if tag not in VOID:
            names = re.findall("[a-z]+", " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower())
            self.open.append((tag, (() if tag in INLINE else (tag,)) + tuple(f".{n}" for n in names)))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag == "svg":  # of the hidden elements only this one may close itself
            self.open.pop()

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                break

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self.end_head()
        if not any(tag in HIDDEN for tag, _ in self.open):
            self.parts.append(data)
            if any(tag == "a" for tag, _ in self.open):
                self.linked += len(data)


def blocks(html: str | None) -> list[Block]:
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.found


@dataclass
class Field:
    """weights: for each sign, how much it speaks for the main text; change: what a change of kind costs."""

    weights: dict[str, float]
    change: np.ndarray

    def label(self, page: list[Block]) -> list[bool]:
        """The likeliest labels of all blocks together (Viterbi)."""
        (stay_0, to_1), (to_0, stay_1) = self.change.tolist()
        best, back = (0.0, 0.0), []
        for i, block in enumerate(page):
            score = sum(self.weights.get(s, 0.0) for s in block.signs())
            if i:
                other, main = (best[0] + stay_0, best[1] + to_0), (best[0] + to_1, best[1] + stay_1)
                back.append((other[1] > other[0], main[1] >= main[0]))
                best = (max(other), max(main) + score)
            else:
                best = (0.0, score)
        labels = [best[1] > best[0]]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1][: len(page)]


def fit(pages: list[list[tuple[list[str], bool]]], steps: int = 300, rate: float = 0.5, shrink: float = 1e-4) -> Field:
    """Maximum likelihood of the labels, by gradient ascent with expectations from forward-backward sums."""
    names = {s: k for k, s in enumerate(sorted({s for page in pages for signs, _ in page for s in signs}))}
    pages = sorted(pages, key=len, reverse=True)
    length = np.array([len(page) for page in pages])
    start, total = np.cumsum(length) - length, length.sum()
    found = [[names[s] for s in signs] for page in pages for signs, _ in page]
    block, sign = np.repeat(np.arange(total), [len(f) for f in found]), np.concatenate(found)
    y = np.array([label for page in pages for _, label in page], int)
    # The blocks at each place but the first, of all pages that are as long.
    places = [start[: np.searchsorted(-length, -t)] + t for t in range(1, length[0])]
    later = np.setdiff1d(np.arange(total), start)
    w, change = np.zeros(len(names)), np.zeros((2, 2))
    w_speed, change_speed = np.full(len(names), 1e-8), np.full((2, 2), 1e-8)
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[later - 1], y[later]), 1)
    for _ in range(steps):
        score = np.stack([np.zeros(total), np.bincount(block, w[sign], total)], axis=1)
        ahead, behind = score.copy(), np.zeros_like(score)
        for at in places:
            before = ahead[at - 1]
            ahead[at] += np.logaddexp(before[:, :1] + change[0], before[:, 1:] + change[1])
        for at in reversed(places):
            after = score[at] + behind[at]
            behind[at - 1] = np.logaddexp(after[:, :1] + change[:, 0], after[:, 1:] + change[:, 1])
        whole = np.repeat(np.logaddexp.reduce(ahead[start + length - 1], axis=1), length)
        main = np.exp(ahead[:, 1] + behind[:, 1] - whole)
        both = np.exp(ahead[later - 1, :, None] + change + (score + behind)[later, None, :] - whole[later, None, None])
        for value, speed, slope in (
            (w, w_speed, np.bincount(sign, (y - main)[block], len(names)) / total - shrink * w),
            (change, change_speed, (seen - both.sum(axis=0)) / total - shrink * change),
        ):
            speed += slope**2
            value += rate * slope / np.sqrt(speed)
    return Field({s: float(w[k]) for s, k in names.items()}, change)


def labelled(pages: list[str], seed: int = 5) -> list[list[tuple[list[str], bool]]]:
    """Training pages: blocks of real pages set into known layouts.

    Where a page marks its article (`article` or `main`), its blocks are labelled by that, once as
    they are and once with the article in another container and with menus, notices, comments and the
    like added around and inside it.
    """
    choose, out = random.Random(seed), []
    for html in pages:
        found = blocks(html)
        main = [bool({"article", "main"} & set(b.around)) and not {"nav", "aside", "footer", "form"} & set(b.around) for b in found]
        if not any(main):
            continue
        out.append([(b.signs(), m) for b, m in zip(found, main)])
        article, page = tuple(choose.choice(ARTICLES).split()), []

        def extra(inside: tuple[str, ...]) -> None:
            around = inside + tuple(choose.choice(AROUND).split())
            for _ in range(choose.randint(1, 4)):
                text = choose.choice(found)
                page.append((Block(text.text, ("html", "body", *around, choose.choice(["p", "div", "li"])), text.linked).signs(), False))

        for b, m in zip(found, main):
            if choose.random() < 0.15:
                extra(article if m and choose.random() < 0.7 else ())
            if m:
                page.append((Block(b.text, ("html", "body", *article, b.around[-1]), b.linked).signs(), True))
            else:
                page.append((b.signs(), False))
        extra(article)
        extra(())
        out.append(page)
    return out


def train(pages: DataFrame, most_pages: int = 300, most_bytes: int = 100_000) -> Field:
    """Fits the field on at most `most_pages` pages (page_id, html) of up to `most_bytes`, chosen by a hash of their ids.

    Each partition offers its first pages by name only; the text of the chosen ones is fetched afterwards.
    Of equal rows one is used.
    """
    name = F.xxhash64("page_id", "html")
    short = pages.where(F.octet_length("html") <= most_bytes).select(F.xxhash64("page_id").alias("place"), "page_id", name.alias("name"), "html")
    chosen = [r.name for r in short.select("place", "page_id", "name").orderBy("place", "page_id", "name").limit(most_pages).collect()]
    found = {r.name: r.html for r in short.where(F.col("name").isin(chosen)).select("name", "html").dropDuplicates(["name"]).collect()}
    known = labelled([found[name] for name in dict.fromkeys(chosen)])
    if not known:  # no page marks its article: plain layouts still teach the names of containers
        text = "<p>" + "Some words of an article, one after the other. " * 5 + "</p>"
        known = labelled([f"<html><body><nav><li><a>Home</a></li></nav><article>{text * 4}</article></body></html>"] * most_pages)
    return fit(known)


def extract_text(pages: DataFrame, model: Field) -> DataFrame:
    """Adds the main text of each page: its blocks in order, with an empty line between.

    Character references are decoded and white space inside a block becomes one space.  Null and empty
    pages, and pages without main text, give an empty string.  A column named text is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in pages.columns if c != "text"]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html in batch["html"].to_pylist():
                found = blocks(html)
                texts.append("\n\n".join(b.text for b, main in zip(found, shared.value.label(found) if found else []) if main))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(texts, pa.string())], [*kept, "text"])

    return pages.select(*kept).mapInArrow(extract, pages.select(*kept).withColumn("text", F.lit("")).schema)


def pages_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of each page without menus, notices, comments and other surroundings."""
    pages = table(spark, folder, "pages")
    found = extract_text(pages.select("page_id", "url", "html"), train(pages))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
