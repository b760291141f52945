"""Prepares documents for training: filters, removes copies and leaks, and encodes what is left.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written before the next one
reads it.  All but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import common, contamination, near_copies, passages, tokens, toxicity


def with_row(docs: DataFrame) -> DataFrame:
    """Documents as doc_id, text and row: all columns together, so that no operator meets their names."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject; a null or empty text stays."""
    model = toxicity.train_on_folds(spark, docs, folder)
    return toxicity.score_toxicity(with_row(docs), model).where("score < 0.5 or coalesce(text, '') = ''").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id, once if its row is repeated.  Null texts are one text."""
    copies = near_copies.near_copies(docs).where("not stays").select("doc", "text_key").distinct()
    rows = common.keyed(docs, F.struct("*").alias("row")).drop("text")
    return rows.join(copies, ["doc", "text_key"], "left_anti").dropDuplicates(["doc", "text_key"]).select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 50 words or more that a document with a smaller id has too; those of which nothing is left go.

    A column n_chars is set to the length of what is left.
    """
    cut = passages.cut_passages(docs).where("n_removed < n_words or n_removed = 0")
    row = F.when(F.col("n_removed") > 0, F.col("row").withField("text", F.col("kept"))).otherwise(F.col("row"))
    if "n_chars" in docs.columns:
        n_chars = F.char_length("kept").cast(docs.schema["n_chars"].dataType)
        row = F.when(F.col("n_removed") > 0, row.withField("n_chars", n_chars)).otherwise(row)
    return cut.select(row.alias("row")).select("row.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of the benchmark; a null text has none."""
    rows = common.keyed(docs, F.struct("*").alias("row"))
    found = contamination.find_contamination(rows.select(F.xxhash64("doc", "text_key").alias("doc_id"), "text"), common.table(spark, folder, "benchmark"))
    leaks = found.where(F.size("hit_words") > 0).select(F.col("doc_id").alias("name")).distinct()
    return rows.withColumn("name", F.xxhash64("doc", "text_key")).join(leaks, "name", "left_anti").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document; none for a null text."""
    return tokens.encode_texts(docs, tokens.read_ranks(spark)).select("doc_id", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of the documents that all stages keep."""
    docs = common.table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = common.stored(stage(spark, docs, folder))
    return docs
