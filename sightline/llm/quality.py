"""Quality rules: simple counts per document and a likelihood ratio against trusted text.

A document is scored by how much better its hashed words and word pairs fit
the n-gram distribution of trusted documents than that of the whole corpus,
averaged over its n-grams, so length does not matter. Every document is kept
or rejected by a fixed threshold; nothing is sampled.

Toxic documents read much like good ones but for a few words. The same ratio,
taken between documents labelled toxic and all that are labelled good, finds these
words, and a document with ``MIN_TOXIC`` of them goes.

The weights are a constant of two bytes per n-gram class, the same size for every
corpus, so documents are scored where they are read.

A rare n-gram says little: ``PRIOR`` occurrences that fit both distributions alike
pull its weight towards 0. Good documents with rare words of their own therefore
pass in small corpora too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.corpus import bound, read_corpus, rows_with, stored, window_hashes, word_array, word_hashes
from sightline.operators.joins import sized_broadcast

BUCKETS = 1 << 20         # hashed n-gram classes, whatever the size of the corpus
BLOCK = 1 << 12           # weights of so many neighbouring buckets come to the driver as one row
STEP, ZERO = 0.05, 64     # a weight w is stored as the character ZERO + w / STEP, from 1 to 127
PRIOR = 5                 # occurrences added to those in trusted text and to those expected there
MIN_SCORE = -0.15         # mean log ratio per n-gram below which a document goes
MIN_TOXIC = 2             # toxic words that a document goes for
TOXIC_WEIGHT = 0.8        # log ratio from which a word is toxic
# Occurrences that count as no evidence yet: a number, and a share of the labelled text.
TOXIC_PRIOR, TOXIC_PRIOR_SHARE = 16, 2.5e-5
SYMBOLS = r"[#*$%&|<>]"


def hashed_ngrams(df: DataFrame) -> DataFrame:
    """``df`` (words, ...) with ``single`` and ``pairs``: hashes of words and of neighbouring words."""
    hashed = df.withColumn("single", word_hashes(F.col("words")))
    return window_hashes(hashed, "single", 2, "pairs")


def labelled_good(labels: DataFrame) -> DataFrame:
    """(doc_id, toxic) of all documents labelled good; one label of toxic is enough."""
    return labels.filter("quality = 1 AND doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.coalesce("toxic", F.lit(0)) != 0).alias("toxic"))


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Ids of all documents labelled good and not toxic."""
    return labelled_good(labels).filter("NOT toxic").select("doc_id")


def toxic_mark(good_n: int, toxic_n: int) -> Column:
    """Whether a bucket's occurrences are mostly in toxic documents: '1' or '0'."""
    if not good_n or not toxic_n:
        return F.lit("0")
    share = toxic_n / (good_n + toxic_n)
    prior = TOXIC_PRIOR + TOXIC_PRIOR_SHARE * (good_n + toxic_n)
    ratio = (F.col("toxic") + prior * share) / ((F.col("good") + F.col("toxic") + prior) * share)
    return F.when(F.log(ratio) >= TOXIC_WEIGHT, "1").otherwise("0")


def ngram_weights(docs: DataFrame, labels: DataFrame) -> tuple[bytes, bytes]:
    """Per bucket, log of its share in trusted documents over its share in all documents, as a code.

    The second value marks the buckets of toxic words.

    ``PRIOR`` occurrences that fit both alike are added to every bucket. Without
    any trusted document all weights are 0.
    """
    good = sized_broadcast(labelled_good(labels).select(F.col("doc_id").alias("good_id"), "toxic"))
    grams = hashed_ngrams(docs.select("doc_id", word_array(docs["text"]).alias("words")))
    seen = (
        grams.join(good, F.col("doc_id") == F.col("good_id"), "left")
        .select(*[F.coalesce(c, F.lit(False)).cast("int").alias(n)
                  for c, n in ((~F.col("toxic"), "good"), (F.col("toxic"), "toxic"))],
                F.explode_outer(F.concat("single", "pairs")).alias("gram"))
        .filter("gram IS NOT NULL")
        .select(F.pmod("gram", F.lit(BUCKETS)).cast("int").alias("bucket"), F.lit(1).alias("n"), "good",
                "toxic"))
    unseen = docs.sparkSession.range(BUCKETS).select(
        F.col("id").cast("int").alias("bucket"), *[F.lit(0).alias(c) for c in ("n", "good", "toxic")])
    counts = stored(seen.unionByName(unseen).groupBy("bucket").agg(
        *[F.sum(c).alias(c) for c in ("n", "good", "toxic")]), "ngram-counts")
    all_n, good_n, toxic_n = counts.agg(*[F.sum(c) for c in ("n", "good", "toxic")]).first()
    weight = (F.log((F.col("good") + PRIOR) / (F.col("n") * (good_n / all_n) + PRIOR))
              if good_n else F.lit(0.0))
    code = F.least(F.greatest(F.round(weight / STEP) + ZERO, F.lit(1)), F.lit(127)).cast("int")
    in_order = F.sort_array(F.collect_list(F.struct("bucket", F.char(code).alias("code"),
                                                    toxic_mark(good_n, toxic_n).alias("mark"))))
    rows = counts.groupBy(F.floor(F.col("bucket") / BLOCK).alias("block")).agg(
        in_order.alias("b")).select("block", *[F.array_join(f"b.{c}", "").alias(c) for c in (
            "code", "mark")]).orderBy("block").collect()
    return tuple("".join(r[c] for r in rows).encode() for c in ("code", "mark"))


def code_sum(grams: str, codes: bytes) -> Column:
    """Sum of the codes of the hashes in the array column ``grams``."""
    table = F.lit(codes)
    code = lambda g: F.ascii(F.substring(
        table, (F.pmod(g, F.lit(BUCKETS)) + 1).cast("int"), F.lit(1)).cast("string"))
    return F.aggregate(grams, F.lit(0).cast("long"), lambda s, g: s + code(g))


def mean_weight(grams: str, codes: bytes) -> Column:
    """Mean weight of the hashes in the array column ``grams``; 0 without any."""
    return F.when(F.size(grams) > 0, (code_sum(grams, codes) / F.size(grams) - ZERO) * STEP).otherwise(0.0)


def repeated_words(windows: Column) -> Column:
    """Words inside three-word windows that occur twice or more, the first included.

    ``windows`` holds 64-bit hashes by position. They are sorted; those equal
    to a neighbour mark their positions, and each position adds the words that
    the one before it does not cover.
    """
    keyed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = bound(keyed, lambda k: F.transform(
        F.filter(k, lambda s, j: F.coalesce(F.get(k, j - 1)["h"] == s["h"], F.lit(False))
                 | F.coalesce(F.get(k, j + 1)["h"] == s["h"], F.lit(False))),
        lambda s: s["i"]))
    covered = F.aggregate(
        F.sort_array(repeated), F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda acc, p: F.struct((acc["n"] + F.least(p - acc["last"], F.lit(3))).alias("n"),
                                p.alias("last")),
        lambda acc: acc["n"])
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered)


def scored(docs: DataFrame, weights: tuple[bytes, bytes], min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` as struct ``row`` with the counts, the score and the verdict ``kept``.

    A document fails the base rules with fewer than 50 words, or when more than
    half of its words lie in repeated three-word windows. NULL and empty texts
    have no words and fail. Repeated rows are judged alike.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = hashed_ngrams(rows_with(docs, text=docs["text"], words=word_array(docs["text"])))
    counted = window_hashes(split, "single", 3, "triples").select(
        "row", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")
        .alias("n_dup_lines"),
        repeated_words(F.col("triples")).cast("long").alias("n_repeat_words"),
        (code_sum("single", weights[1]) - ord("0") * F.size("single")).alias("n_toxic_words"),
        F.concat("single", "pairs").alias("grams"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = (counted.withColumn("score", mean_weight("grams", weights[0])).drop("grams")
              .withColumn("base_failed", failed)
              .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score)
                          & (F.col("n_toxic_words") < MIN_TOXIC)))
    # Spark would push a later filter below all these steps and compute them over and over.
    return judged.select(F.explode_outer(F.array(F.struct("*"))).alias("judged")).select("judged.*")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of ``docs`` that pass, with all their columns."""
    return scored(docs, ngram_weights(docs, labels)).filter("kept").select("row.*")


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts, score and verdict of every document."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    weights = ngram_weights(docs, read_corpus(spark, root, "labels"))
    return scored(docs, weights).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "score", "n_toxic_words")
