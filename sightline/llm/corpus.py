"""Reading corpus tables, storing steps, and text expressions that several operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.session import shared_dir

# Words are maximal runs of characters other than the ASCII white space below.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder path below the cluster's shared folder, unique to this call."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps start from the stored files: nothing is computed twice, and a
    lost executor costs a re-read.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_array(text: Column) -> Column:
    """Words of ``text`` in order; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once.

    Inside a lambda Spark would otherwise evaluate an array expression again
    for every element.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def word_hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def window_hashes(df: DataFrame, hashes: str, size: int, name: str) -> DataFrame:
    """``df`` with ``name``: the hash of every ``size`` neighbours in the array column ``hashes``.

    Windows of 2, 4, ... elements are built from two halves, so each costs one
    hash per position; other sizes are put together from these. Explode the
    result with ``explode_outer``: for ``explode`` Spark adds a filter on the
    array's size, which computes all steps again.
    """
    def together(left: str, right: str, shift: int) -> Column:
        return F.zip_with(left, F.slice(right, F.lit(shift + 1), F.size(right)),
                          lambda a, b: F.xxhash64(a, b))
    made, width = {1: hashes}, 1
    while 2 * width <= size:
        made[2 * width] = f"_{name}_{2 * width}"
        df = df.withColumn(made[2 * width], together(made[width], made[width], width))
        width *= 2
    whole = made[width]
    for part in [p for p in sorted(made, reverse=True) if p < width and size & p]:
        step = f"_{name}_{width + part}"
        df, whole, width = df.withColumn(step, together(whole, made[part], width)), step, width + part
    full = F.greatest(F.size(hashes) - (size - 1), F.lit(0))
    return df.withColumn(name, F.slice(whole, F.lit(1), full))


def number_array(values) -> Column:
    """A constant ``array<double>`` column of a bounded list of numbers."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast("array<double>")


def rows_with(docs: DataFrame, **columns: Column) -> DataFrame:
    """``docs`` packed into one struct column ``row`` beside the given columns.

    Own columns of the input can then never clash with working columns;
    ``select("row.*")`` restores the input.
    """
    return docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
                       *[c.alias(n) for n, c in columns.items()])


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is not in ``ids``, with all their columns."""
    gone = ids.select(F.col("doc_id").alias("gone_id")).distinct()
    rows = rows_with(docs, doc_id=docs["doc_id"])
    return rows.join(gone, F.col("doc_id").eqNullSafe(F.col("gone_id")), "left_anti").select(
        "row.*")


def text_blocks(texts, chars: int = 1 << 20):
    """(start, stop) of consecutive slices of ``texts`` with about ``chars`` characters each."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= chars:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
