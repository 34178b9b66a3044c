"""Removing lines that an earlier document already has, typing differences included.

Two lines are the same when they are equal or, from ``MIN_CHARS`` characters
on, when at most ``EDITS`` character edits separate them.
A line is cut into ``EDITS`` + 1 segments. A line within the edit limit must
contain one of the segments unchanged, near the same place, so an index of
segments finds every candidate, and the bounded edit distance confirms it.
Where many lines share a segment, as variants of one template do, they are
compared in blocks of bounded size instead of as a row per pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.components import components
from sightline.llm.corpus import read_corpus, rows_with, stored
from sightline.operators.joins import sized_broadcast

EDITS = 2
MIN_CHARS = 40     # in shorter lines an edit may change the meaning; only equal ones are repeats

FEW = 8            # lines with a segment in common that are still paired row by row
BLOCK_CHARS = 1 << 18


def _segment(length: int | Column, i: int, edits: int) -> tuple[Column, Column]:
    """Start (from 1) and size of segment ``i``: the later ones take the remainder."""
    parts = edits + 1
    short = F.floor(length / parts)
    longer = length % parts                    # so many segments have one character more
    before = F.greatest(F.lit(i) - (F.lit(parts) - longer), F.lit(0))
    return ((short * i + before + 1).cast("int"),
            (short + F.when(F.lit(i) >= F.lit(parts) - longer, 1).otherwise(0)).cast("int"))


def segment_keys(line: Column, n: Column, edits: int = EDITS) -> Column:
    """One hash per segment of ``line`` (of length ``n``): length, number and characters."""
    keys = []
    for i in range(edits + 1):
        start, size = _segment(n, i, edits)
        keys.append(F.xxhash64(n, F.lit(i), F.substring(line, start, size)))
    return F.array(*keys)


def probe_keys(line: Column, n: Column, edits: int = EDITS) -> Column:
    """Hashes of all substrings that a segment of a similar line could equal.

    Partners are as long as ``line`` or up to ``edits`` characters shorter.
    Segment ``i`` of a partner shorter by ``d`` starts in ``line`` within ``i``
    characters of its own place when seen from the left, and within
    ``edits - i`` of it, shifted by ``d``, when seen from the right.
    """
    keys = []
    for d in range(edits + 1):
        for i in range(edits + 1):
            start, size = _segment(n - d, i, edits)
            for shift in range(max(-i, d - (edits - i)), min(i, d + edits - i) + 1):
                at = start + shift
                keys.append(F.when(
                    (at >= 1) & (at + size - 1 <= n),
                    F.xxhash64(n - d, F.lit(i), F.substring(line, at, size))))
    return F.array_distinct(F.array_compact(F.array(*keys)))


def crowd_links(crowds: DataFrame, edits: int = EDITS) -> DataFrame:
    """Pairs (a, b) within ``edits`` among the lines (key, line_id, line) of each ``key``.

    Every two blocks of a key's lines meet in one row, so memory is bounded,
    the comparisons of a key are spread over tasks, and only links become rows.
    """
    parts = F.ceil(F.sum(F.length("line") + 16) / BLOCK_CHARS).cast("int")
    rows = crowds.join(crowds.groupBy("key").agg(parts.alias("parts")), "key").withColumn(
        "own", F.pmod(F.xxhash64("line_id"), F.col("parts")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    cells = rows.groupBy("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).agg(
        F.collect_list(F.struct("own", "line_id", "line")).alias("lines"))

    def partners(x: Column) -> Column:
        alike = F.filter("lines", lambda y: (x.line_id < y.line_id) & (
            (F.col("i") == F.col("j")) | (x.own != y.own)) & (F.levenshtein(x.line, y.line, edits) >= 0))
        return F.transform(alike, lambda y: F.struct(x.line_id.alias("a"), y.line_id.alias("b")))
    return cells.select(F.explode(F.flatten(F.transform("lines", partners))).alias("pair")).select(
        "pair.a", "pair.b").distinct()


def similar_lines(lines: DataFrame, edits: int = EDITS) -> DataFrame:
    """Pairs (a, b) of different ``line_id`` whose ``line`` texts are within ``edits``.

    ``lines`` holds each text once. Texts are looked up for candidates only.
    """
    measured = lines.select("line_id", "line", F.length("line").alias("n"))
    keyed = lambda keys, side: measured.select(
        F.col("line_id").alias(side),
        F.explode_outer(keys(F.col("line"), F.col("n"), edits)).alias("key"))
    # A key of many lines keeps one row without a line: whatever meets it joins the key's crowd.
    # Its own lines do too, as each line looks for its own segments.
    same = Window.partitionBy("key")
    crowded = F.col("size") > FEW
    index = keyed(segment_keys, "a").select(
        "a", "key", F.count("a").over(same).alias("size"), F.min("a").over(same).alias("first")).filter(
        ~crowded | (F.col("a") == F.col("first"))).select(
        "key", F.when(~crowded, F.col("a")).alias("a"), F.when(crowded, F.col("key")).alias("crowd"))
    found = stored(index.join(keyed(probe_keys, "b"), "key").filter("a IS NULL OR a != b")
                   .select("a", "b", "crowd").distinct(), "line-pairs")
    wanted = found.select(F.explode(F.array("a", "b")).alias("line_id")).filter(
        "line_id IS NOT NULL").distinct()
    texts = stored(lines.join(sized_broadcast(wanted), "line_id", "left_semi")
                   .select("line_id", "line"), "line-texts")
    left = texts.select(F.col("line_id").alias("a"), F.col("line").alias("line_a"))
    right = texts.select(F.col("line_id").alias("b"), F.col("line").alias("line_b"))
    distance = F.levenshtein("line_a", "line_b", edits)
    pairs = found.filter("crowd IS NULL").select("a", "b")
    crowds = found.filter("crowd IS NOT NULL").select(F.col("crowd").alias("key"), F.col("b").alias("line_id"))
    return pairs.join(left, "a").join(right, "b").filter(distance >= 0).select("a", "b").unionByName(
        crowd_links(crowds.join(texts, "line_id"), edits))


def repeated_line_places(docs: DataFrame, edits: int = EDITS,
                         min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, line_no) of every line that has an equal or similar one earlier.

    Order is by document id, then by line number. Of each class of linked
    lines the earliest stays. Lines shorter than ``min_chars`` are compared
    for equality only, and go when an earlier document has them: within one
    document a short line may belong where it is. Blank lines part paragraphs
    and are no repeats.
    """
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    lines = lines.filter(F.col("line").rlike(r"[^\x20\x09-\x0D]"))
    place = F.struct("doc_id", "line_no")
    key = F.xxhash64("line")
    short = F.length(F.trim("line")) < min_chars
    places = stored(lines.select("doc_id", "line_no", key.alias("line_id"), short.alias("short")),
                    "line-places")
    texts = stored(lines.filter(~short)
                   .groupBy(key.alias("line_id")).agg(F.min("line").alias("line")),
                   "line-classes")
    classes = stored(components(similar_lines(texts, edits)), "similar-lines")
    grouped = places.join(sized_broadcast(classes.withColumnRenamed("id", "line_id")),
                          "line_id", "left").select(
        "doc_id", "line_no", "short", F.coalesce("component", "line_id").alias("line_class"))
    first = stored(grouped.groupBy("line_class").agg(
        F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1"), "first-lines")
    elsewhere = ~F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
    return (grouped.join(sized_broadcast(first), "line_class")
            .filter(F.when(F.col("short"), elsewhere).otherwise(place != F.col("first")))
            .select("doc_id", "line_no"))


def without_repeated_lines(docs: DataFrame, edits: int = EDITS,
                           min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` as struct ``row`` with ``text`` less its repeated lines, ``n_lines`` and ``n_removed``.

    NULL and empty texts stay as they are. Rows that share a ``doc_id`` lose
    the same line numbers. A document may lose all its lines; its text is then
    empty.
    """
    removed = (repeated_line_places(docs, edits, min_chars).distinct()
               .groupBy("doc_id").agg(F.collect_set("line_no").alias("gone"))
               .withColumnRenamed("doc_id", "gone_id"))
    joined = rows_with(docs, doc_id=docs["doc_id"]).join(
        removed, F.col("doc_id").eqNullSafe(F.col("gone_id")), "left")
    lines = F.split("row.text", "\n")
    left = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("gone", i)), "\n")
    return joined.select(
        "row", F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(left).alias("text"),
        F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"))


def line_dedup_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its text less repeated lines and the number of lines removed."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    return without_repeated_lines(docs).select("row.doc_id", "text", "n_lines", "n_removed")
