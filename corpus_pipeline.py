"""Cleaning a text corpus for training, stage by stage.

Each stage takes the documents that the one before it kept, and its result is
stored before the next begins:

1. quality rules: documents of poor text go,
2. line dedup: lines that an earlier document already has are cut,
3. near duplicates: one document of each group of near copies stays,
4. decontamination: documents that contain benchmark questions go,
5. encoding: token ids of every remaining text, and the text that they decode to.

All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm import bpe, decontaminate, line_dedup, near_dup, quality
from sightline.llm.corpus import read_corpus, stored, without_ids


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return quality.keep_good(docs, read_corpus(spark, root, "labels"))


def new_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Texts without repeated lines. A document that had nothing else goes."""
    cut = line_dedup.without_repeated_lines(docs)
    left = cut.filter((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`")
                         for c in docs.columns])


def single_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return without_ids(docs, near_dup.near_duplicates(docs).filter("NOT kept"))


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return without_ids(docs, decontaminate.contaminated(
        docs, read_corpus(spark, root, "benchmark")))


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return bpe.encoded(docs, bpe.vocabulary_path())


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", new_lines),
    ("near duplicates", single_copies),
    ("benchmark decontamination", free_of_benchmarks),
    ("encoding", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of the folder ``root``."""
    docs = read_corpus(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
