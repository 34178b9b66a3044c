"""Exact copies of documents, found without bringing all copies of a text together.

Two texts are copies when they are identical apart from white space. Copies are
merged in three steps, and each step compares the whole texts, not only their
digests:

1. every task merges the copies among its own rows,
2. what the tasks found is merged per digest and salt, so that a text which a
   third of all documents share is spread over ``SALTS`` tasks,
3. the winners of the salts are merged per digest.

Of each group the longest original text stays, of equally long ones the one
with the smallest ``doc_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.corpus import read_corpus, stored, without_ids

BLANKS = " \t\n\x0b\x0c\r"
SALTS = 32


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def copy_groups(docs: DataFrame, digest=sha256) -> DataFrame:
    """One row per distinct text: digest, best (-length, doc_id) and group_size.

    ``content`` holds the text only where other texts have the same digest.
    """
    content = F.translate(F.coalesce("text", F.lit("")), BLANKS, "")
    rows = docs.select(
        content.alias("content"), digest(content).alias("digest"),
        F.struct((-F.length(F.coalesce("text", F.lit("")))).alias("rank"),
                 F.col("doc_id").isNull().alias("unnamed"), "doc_id").alias("best"),
        (F.spark_partition_id() % SALTS).alias("salt"))
    # Spark merges equal (digest, content) within each task before it sends them on.
    salted = rows.groupBy("digest", "content", "salt").agg(
        F.min("best").alias("best"), F.count(F.lit(1)).alias("copies"))
    # Dealt by digest alone, so that different texts of one digest meet in one task.
    groups = salted.repartition("digest").groupBy("digest", "content").agg(
        F.min("best").alias("best"), F.sum("copies").alias("group_size"))
    alone = F.count(F.lit(1)).over(Window.partitionBy("digest")) == 1
    return groups.select("digest", F.when(~alone, F.col("content")).alias("content"),
                         F.col("best.doc_id").alias("keep_id"), "group_size")


def copies(docs: DataFrame, digest=sha256) -> DataFrame:
    """doc_id, keep_id, group_size, kept and digest for every row of ``docs``.

    A NULL text counts as empty, and all texts without a word are copies of each
    other. Rows with the same ``doc_id`` are one document: they stay or go
    together, and each counts in ``group_size``. A row without ``doc_id`` gives
    way to equally long copies that have one. Other columns take no part; an
    empty table gives an empty result.
    """
    groups = stored(copy_groups(docs, digest), "copy-groups")
    content = F.translate(F.coalesce("text", F.lit("")), BLANKS, "")
    rows = docs.select("doc_id", digest(content).alias("digest"), content.alias("own"))
    same = rows["digest"] == groups["digest"]
    if not groups.filter("content IS NOT NULL").isEmpty():     # a digest stands for several texts
        same &= groups["content"].isNull() | (rows["own"] == groups["content"])
    return rows.join(groups, same).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        rows["digest"])


def single_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of copies, all columns kept."""
    return without_ids(docs, copies(docs).filter("NOT kept"))


def copy_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy that stays in its place and the digest of its text."""
    return copies(read_corpus(spark, root, "documents")).withColumnRenamed("digest", "text_sha256")
