"""Finding documents that contain benchmark questions, changed numbers and names included.

Words become a template: numbers, names inside a sentence and units of measure
are replaced by typed placeholders. Windows of template words are hash-joined
with those of the benchmark. The original words behind the placeholders must
then map one to one between question and document, as they do when a question
was merely given new values. Windows of the plain lower-case words are looked up
as well, so an exact copy is found whatever its words would become.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.corpus import read_corpus, stored, window_hashes
from sightline.operators.joins import sized_broadcast

WINDOW = 8             # template words per window
MIN_COVERAGE = 0.5     # share of a question's windows that a document must contain
NAME_MARK = "\u0001"
NAME, NUMBER, UNIT = 1, 2, 3      # placeholders; other words are represented by their hash
UNITS = ["cm", "eur", "feet", "ft", "g", "hour", "hours", "inch", "inches", "kg", "km", "lb", "m",
         "mile", "miles", "min", "minute", "minutes", "ml", "mm", "percent", "second", "seconds",
         "usd"]


def marked_words(text: Column) -> Column:
    """Lower-case words without punctuation; names begin with ``NAME_MARK``.

    A name is a capitalised word that follows another word of its sentence.
    """
    marked = F.regexp_replace(F.coalesce(text, F.lit("")),
                              r"(?=\p{Lu}\p{Ll})(?<=[\p{L}\p{N},;] )", NAME_MARK)
    return F.array_remove(F.split(F.lower(marked), r"[^\p{L}\p{N}\x01]+"), "")


def template_word(word: Column) -> Column:
    return (F.when(word < "\u0002", F.lit(NAME)).when((word >= "0") & (word < ":"), F.lit(NUMBER))
            .when(word.isin(UNITS), F.lit(UNIT)).otherwise(F.xxhash64(word)))


def template_windows(texts: DataFrame, size: int) -> DataFrame:
    """``texts`` (words, ...) with ``template`` and the hashes of its windows.

    ``windows`` has one hash per window of the template, ``plain_windows`` one per
    window of the words themselves.
    """
    shaped = texts.withColumn("template", F.transform("words", template_word)).withColumn(
        "plain", F.transform("words", lambda w: F.xxhash64(F.translate(w, NAME_MARK, ""))))
    return window_hashes(window_hashes(shaped, "template", size, "windows"),
                         "plain", size, "plain_windows")


def question_windows(questions: DataFrame, size: int) -> DataFrame:
    """(item_id, hash, item_at, telling, item_windows, item_words) of questions with ``words``.

    Every window is listed with its plain words, ``item_words`` being NULL, and
    those with placeholders also as a template. A template in which
    placeholders outnumber plain words says nothing and is left out; ``telling``
    is false for such a window. ``item_windows`` counts all windows of a
    question and the telling ones.
    """
    slots = lambda w: F.size(F.filter(w, lambda t: t.isin(NAME, NUMBER, UNIT)))
    rows = template_windows(questions, size).select(
        "item_id", "words", "template",
        F.posexplode_outer(F.arrays_zip("windows", "plain_windows")).alias("item_at", "hashes"))
    part = lambda c: F.slice(c, F.col("item_at") + 1, F.lit(size))
    rows = rows.withColumn("slots", slots(part("template"))).withColumn(
        "telling", F.col("slots") * 2 <= size)
    total = rows.groupBy("item_id").agg(F.struct(
        F.count(F.lit(1)).alias("every"), F.count_if("telling").alias("telling"))
        .alias("item_windows"))
    rows = rows.join(F.broadcast(total), "item_id")
    columns = ["item_id", "item_at", "telling", "item_windows"]
    return rows.select(
        F.col("hashes.plain_windows").alias("hash"), *columns,
        F.lit(None).cast("array<string>").alias("item_words")).unionByName(
        rows.filter("telling AND slots > 0").select(
            F.col("hashes.windows").alias("hash"), *columns, part("words").alias("item_words")))


def consistent_hits(docs: DataFrame, hits: DataFrame, size: int) -> DataFrame:
    """``hits`` of windows with placeholders whose values map one to one, with ``new_values``.

    Values are compared over each occurrence of a question, that is over the
    windows that lie equally far from its start. Only documents with such
    hits are read again.
    """
    by_doc = hits.groupBy(F.col("doc_id").alias("hit_id")).agg(
        F.collect_list(F.struct("item_id", "item_at", "item_windows", "item_words", "at"))
        .alias("hits"))
    found = (docs.select("doc_id", "text")
             .join(by_doc, F.col("doc_id").eqNullSafe(F.col("hit_id")))
             .select("doc_id", marked_words(F.col("text")).alias("words"), "hits")
             .select("doc_id", "words", F.explode("hits").alias("hit"))
             .select("doc_id", "hit.*", F.slice("words", F.col("hit.at") + 1, F.lit(size))
                     .alias("doc_words")))
    is_slot = lambda p: template_word(p["item_words"]).isin(NAME, NUMBER, UNIT)
    pairs = F.filter(F.arrays_zip("item_words", "doc_words"), is_slot)
    occurrence = found.groupBy("doc_id", "item_id", "item_windows",
                               (F.col("at") - F.col("item_at")).alias("offset")).agg(
        F.collect_set("item_at").alias("places"),
        F.array_distinct(F.flatten(F.collect_set(pairs))).alias("slots"))
    one_to_one = ((F.size("slots") == F.size(F.array_distinct("slots.item_words")))
                  & (F.size("slots") == F.size(F.array_distinct("slots.doc_words"))))
    return occurrence.filter(one_to_one).select(
        "doc_id", "item_id", "item_windows", F.explode("places").alias("item_at"),
        F.lit(True).alias("telling"),
        F.exists("slots", lambda s: s["item_words"] != s["doc_words"]).alias("new_values"))


def contaminated(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW,
                 min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """(doc_id, item_id, coverage, new_values) for every question found in a document.

    Questions with fewer words than ``size`` are looked up whole. ``coverage`` is
    the share of windows found, of all or of those that are telling as
    templates, whichever is higher. NULL and empty texts match nothing, and
    rows that share an id count as one document.
    """
    questions = stored(benchmark.select("item_id", marked_words(F.col("text")).alias("words"))
                       .filter(F.size("words") > 0).distinct(), "questions")
    length = F.least(F.size("words"), F.lit(size))
    words = docs.select("doc_id", marked_words(F.col("text")).alias("words"))
    found = docs.sparkSession.createDataFrame(
        [], "doc_id long, item_id long, item_windows struct<every: long, telling: long>, "
            "item_at int, telling boolean, new_values boolean")
    for n in [r[0] for r in questions.select(length).distinct().collect()]:   # at most ``size``
        index = stored(question_windows(questions.filter(length == n), n), "question-windows")
        windows = template_windows(words, n).select(
            "doc_id", F.posexplode_outer(F.arrays_zip("windows", "plain_windows"))
            .alias("at", "hashes")).select(
            "doc_id", "at", F.explode_outer(F.array("hashes.windows", "hashes.plain_windows"))
            .alias("hash"))
        hits = stored(windows.join(sized_broadcast(index), "hash").drop("hash"), "window-hits")
        plain, shaped = hits.filter("item_words IS NULL"), hits.filter("item_words IS NOT NULL")
        found = found.unionByName(plain.select(
            "doc_id", "item_id", "item_windows", "item_at", "telling",
            F.lit(False).alias("new_values")))
        if not shaped.isEmpty():
            found = found.unionByName(consistent_hits(docs, shaped, n))
    share = lambda places, total: F.size(F.collect_set(places)) / F.nullif(total, F.lit(0))
    return (found.groupBy("doc_id", "item_id", "item_windows")
            .agg(F.greatest(
                share(F.col("item_at"), F.col("item_windows.every")),
                share(F.when(F.col("telling"), F.col("item_at")), F.col("item_windows.telling")))
                .alias("coverage"), F.max("new_values").alias("new_values"))
            .filter(F.col("coverage") >= min_coverage)
            .select("doc_id", "item_id", "coverage", "new_values"))


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of a document and a benchmark question that it contains."""
    return contaminated(read_corpus(spark, root, "documents"),
                        read_corpus(spark, root, "benchmark"))
