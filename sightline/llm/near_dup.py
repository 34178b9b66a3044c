"""Near-duplicate documents by HyperMinHash signatures and confirmed links.

A document's set of word shingles is hashed into ``BANDS * ROWS`` buckets. Of
the smallest hash in each bucket only the number of leading zeros and a few
mantissa bits are kept. Documents that agree on all registers of a band are
candidates. The Jaccard similarity estimated from the registers, corrected for
chance agreement, sorts out most false ones; the full sets decide the rest.

Groups of copies are never expanded into all pairs. Equal sets form one class.
In each bucket every member is compared with one centre only. Members linked
with the centre are linked with each other through it. For the others the
triangle inequality of the Jaccard distance limits who their partners can be;
these are compared in blocks of bounded size, so no link is lost and no row
is made per pair.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.components import components
from sightline.llm.corpus import read_corpus, stored, text_blocks
from sightline.operators.joins import sized_broadcast
from sightline.session import ship_package

BANDS, ROWS = 36, 5        # at similarity 0.8 fewer than one link in a million shares no band
BUCKETS = BANDS * ROWS
MANTISSA_BITS = 10
# Two different minima have equally many leading zeros in one of three cases.
CHANCE = 1 / (3 << MANTISSA_BITS)
PERCENT = 80
BLOCK_BYTES = 8 << 20
EMPTY = np.uint64(1 << 32)
# Column b lists all buckets in the order in which bucket b, when empty, asks them.
DONORS = np.random.default_rng(7).permuted(
    np.tile(np.arange(BUCKETS)[:, None], BUCKETS), axis=0)


def mixed(x: np.ndarray) -> np.ndarray:
    """Bits of 64-bit numbers scattered (the finishing steps of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[str], width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles of ``width`` words.

    A-Z are lowered and words end at ASCII white space. A text with fewer
    words has its whole sequence as one shingle, one without words has none.
    """
    words = [t.encode().lower().split() for t in texts]
    flat = pd.util.hash_array(np.array([w for ws in words for w in ws] + [b""], object),
                              categorize=False)[:-1]
    out, start = [], 0
    for ws in words:
        own = flat[start:start + len(ws)]
        start += len(ws)
        n = max(1, len(own) - width + 1) if len(own) else 0
        size = min(width, len(own))
        total = np.full(n, np.uint64(size))
        for k in range(size):
            total = mixed(total * np.uint64(0x9E3779B97F4A7C15) + own[k:k + n])
        out.append(np.unique(total))
    return out


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of compressed bucket minima per set.

    An empty bucket takes over the minimum of another one, the first filled
    one in an order of its own, so that the buckets of a band stay independent
    in short texts too.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    flat = np.concatenate([*sets, np.array([], np.uint64)])
    bucket = ((flat >> np.uint64(32)) * np.uint64(BUCKETS) >> np.uint64(32)).astype(np.int64)
    low = np.full(len(sets) * BUCKETS, EMPTY)
    np.minimum.at(low, owner * BUCKETS + bucket, flat & np.uint64(0xFFFFFFFF))
    low = low.reshape(-1, BUCKETS)
    gaps = np.flatnonzero(((low == EMPTY).any(axis=1)) & (low != EMPTY).any(axis=1))
    part = low[gaps]
    row, col = np.nonzero(part == EMPTY)
    for choice in DONORS:
        if not len(row):
            break
        donor = part[row, choice[col]]
        low[gaps[row], col] = donor
        row, col = row[donor == EMPTY], col[donor == EMPTY]
    zeros = 32 - np.frexp(low.astype(float))[1]
    mantissa = (low << (zeros + 1).astype(np.uint64) & np.uint64(0xFFFFFFFF)) >> np.uint64(
        32 - MANTISSA_BITS)
    return (zeros << MANTISSA_BITS).astype(np.uint16) | mantissa.astype(np.uint16)


def band_keys(regs: np.ndarray) -> np.ndarray:
    bands = regs.reshape(len(regs), BANDS, ROWS).astype(np.uint64)
    key = np.arange(BANDS, dtype=np.uint64)[None, :] + np.zeros((len(regs), 1), np.uint64)
    for k in range(ROWS):
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, k])
    return key.view(np.int64)


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of register rows, less the agreement that chance brings."""
    return ((a == b).mean(axis=1) - CHANCE) / (1 - CHANCE)


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, registers, bands); set_a and set_b name the set."""
    def run(batches):
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for start, stop in text_blocks(texts):
                sets = shingle_sets(texts[start:stop], width)
                regs = registers(sets)
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[start:stop],
                    "n_shingles": [len(s) for s in sets],
                    "set_a": [int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets],
                    "set_b": [int(mixed(s).sum(dtype=np.uint64).view(np.int64)) for s in sets],
                    "registers": [r.tobytes() for r in regs], "bands": list(band_keys(regs))})
    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, n_shingles long, set_a long, set_b long, registers binary, "
             "bands array<long>")


def full_sets(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """(id, shingles) of the documents in ``ids``."""
    def run(batches):
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for start, stop in text_blocks(texts):
                yield pd.DataFrame({"id": batch["doc_id"].iloc[start:stop], "shingles": [
                    s.tobytes() for s in shingle_sets(texts[start:stop], width)]})
    ids = ids.select(F.col("id").alias("doc_id")).distinct()
    wanted = docs.join(sized_broadcast(ids), "doc_id", "left_semi")
    return wanted.select("doc_id", "text").mapInPandas(
        run, "id long, shingles binary").dropDuplicates(["id"])


def ends(pairs: DataFrame) -> DataFrame:
    """Ids that occur in ``pairs`` (a, b)."""
    return pairs.select(F.col("a").alias("id")).distinct().unionByName(
        pairs.select(F.col("b").alias("id")).distinct())


def _both(pairs: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
    """``pairs`` (a, b, ...) with the columns of ``table`` for a and for b."""
    for side in ("a", "b"):
        pairs = pairs.join(table.select(
            F.col("id").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns]), side)
    return pairs


def promising(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs whose estimate is not six standard errors below ``percent``."""
    least = percent / 100

    def run(batches):
        for x in batches:
            if len(x):
                a, b = (np.frombuffer(b"".join(x[c]), np.uint16).reshape(-1, BUCKETS)
                        for c in ("registers_a", "registers_b"))
                seen = np.minimum(np.minimum(x["n_shingles_a"], x["n_shingles_b"]), BUCKETS)
                error = np.sqrt(least * (1 - least) / seen)
                yield x.loc[estimated_similarity(a, b) >= least - 6 * error, ["a", "b"]]
    return _both(pairs, classes, "registers", "n_shingles").mapInPandas(run, "a long, b long")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` with ``alike``: the full sets reach ``percent`` similarity; and ``related``.

    Partners of a document that is alike to a centre are related to the centre:
    their distance is at most twice the limit.
    """
    def run(batches):
        for x in batches:
            common, union = [], []
            for a, b in zip(x["shingles_a"], x["shingles_b"]):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                common.append(len(np.intersect1d(a, b, assume_unique=True)))
                union.append(len(a) + len(b) - common[-1])
            common, union = np.array(common, np.int64), np.array(union, np.int64)
            yield pd.DataFrame({"a": x["a"], "b": x["b"], "alike": 100 * common >= percent * union,
                                "related": 100 * common >= (2 * percent - 100) * union})
    return _both(pairs, sets, "shingles").mapInPandas(
        run, "a long, b long, alike boolean, related boolean")


def block_links(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between the ``open`` rows of a block and its other rows.

    A link joins two components, and later rows see them as one. So a block
    returns fewer links than it has rows, however many of them are alike.
    """
    sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
    size = np.array([len(s) for s in sets])
    ids, comps = group["id"].to_numpy(), group["component"].to_numpy()
    owner = np.repeat(np.arange(len(sets)), size)
    flat = np.concatenate(sets)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    links = []
    for i in np.flatnonzero(group["open"]):
        first, last = (np.searchsorted(flat, sets[i], side) for side in ("left", "right"))
        n = last - first
        at = np.repeat(first - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
        common = np.bincount(owner[at], minlength=len(sets))
        alike = np.flatnonzero((100 * common >= percent * (size + size[i] - common))
                               & (comps != comps[i]))
        if len(alike):
            joined, where = np.unique(comps[alike], return_index=True)
            links += [(ids[i], ids[k]) for k in alike[where]]
            comps = np.where(np.isin(comps, joined), comps[i], comps)
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def group_links(rows: DataFrame, percent: int) -> DataFrame:
    """Links of the ``open`` rows of each ``group`` to other rows of it that are in another component.

    ``rows`` hold (group, id, component, open, shingles). A group is compared in
    blocks of at most about ``BLOCK_BYTES``, never as a row per pair.
    """
    weight = F.length("shingles") + 64
    blocks = lambda size: F.ceil(F.coalesce(size, F.lit(0)) / BLOCK_BYTES).cast("int")
    sizes = rows.groupBy("group").agg(
        blocks(F.sum(F.when(F.col("open"), weight))).alias("open_blocks"),
        blocks(F.sum(weight)).alias("all_blocks")).filter("open_blocks > 0")
    rows = rows.join(sizes, "group")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    columns = ("group", "id", "component", "shingles")
    opened = rows.filter("open").select(
        *columns, F.lit(True).alias("open"), own("open_blocks").alias("i"), every("all_blocks")
        .alias("j"))
    others = rows.select(
        *columns, F.lit(False).alias("open"), every("open_blocks").alias("i"), own("all_blocks")
        .alias("j"))
    return opened.unionByName(others).groupBy("group", "i", "j").applyInPandas(
        lambda group: block_links(group, percent), "a long, b long")


def family_links(checked: DataFrame, grouped: DataFrame, sets: DataFrame,
                 percent: int) -> DataFrame:
    """Links of documents that are related to a centre ``b`` but in another component.

    Each of them (an open row) meets all documents related to the same centre.
    """
    label = lambda side: grouped.select(F.col("id").alias(side),
                                        F.col("component").alias(f"component_{side}"))
    family = (checked.filter("related").join(label("a"), "a", "left").join(label("b"), "b", "left")
              .select(F.col("b").alias("group"), F.col("a").alias("id"),
                      F.coalesce("component_a", "a").alias("component"),
                      F.coalesce("component_b", "b").alias("component_b"))
              .withColumn("open", F.col("component") != F.col("component_b"))
              .join(sets, "id"))
    return group_links(stored(family, "families"), percent)


def stranger_links(docs: DataFrame, members: DataFrame, checked: DataFrame, grouped: DataFrame,
                   width: int, percent: int) -> DataFrame | None:
    """Links of bucket members that are unrelated to the bucket's centre; None without such members.

    Each of them (an open row) meets all members of the bucket that are not
    alike to the centre: those that are can't be alike to it.
    """
    verdicts = checked.select(F.col("a").alias("id"), F.col("b").alias("centre"), "alike", "related")
    rest = members.join(verdicts, ["id", "centre"], "left").filter("NOT coalesce(alike, false)").select(
        F.col("key").alias("group"), "id", (~F.coalesce("related", F.lit(False))).alias("open"))
    several = rest.groupBy("group").agg(F.max("open").alias("any"), F.count("id").alias("n")).filter(
        "any AND n > 1").select("group")
    rest = stored(rest.join(several, "group"), "strangers")
    if rest.isEmpty():
        return None
    rows = rest.join(grouped, "id", "left").withColumn("component", F.coalesce("component", "id")).join(
        full_sets(docs, rest, width), "id")
    return group_links(stored(rows, "strangers"), percent)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Documents are linked when their sets of ``width``-word shingles share at
    least ``percent`` of their union. ``component_id`` is the smallest id that
    links lead to, and only the document with that id is kept. Texts without
    words and rows without an id are linked with nothing and kept. Rows that
    repeat an id are expected to repeat its text.
    """
    ship_package(docs.sparkSession)
    own = stored(signatures(docs, width), "signatures")
    classes = stored(
        own.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_a", "set_b").agg(
            F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"),
            F.first("registers").alias("registers"), F.first("bands").alias("bands")), "classes")
    rows = classes.select("id", F.explode_outer("bands").alias("key"))
    centres = rows.groupBy("key").agg(F.min("id").alias("centre"), F.count("id").alias("n"))
    members = stored(rows.join(centres.filter("n > 1").drop("n"), "key").filter("id != centre"),
                     "bucket-members")
    pairs = members.select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct()
    pairs = stored(promising(pairs, classes, 2 * percent - 100), "candidates")
    sets = stored(full_sets(docs, ends(pairs), width), "shingle-sets")
    checked = stored(confirmed(pairs, sets, percent), "checked")
    links = checked.filter("alike").select("a", "b")
    grouped = components(links)
    links = links.unionByName(family_links(checked, grouped, sets, percent))

    more = stranger_links(docs, members, checked, grouped, width, percent)
    if more is not None:
        links = links.unionByName(more)

    final = classes.select("set_a", "set_b", "id").join(components(links), "id", "left").select(
        "set_a", "set_b", F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(
        F.col("doc_id"))
    return own.join(final, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component)
        .alias("component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Group and verdict of every document, by pairs of neighbouring words."""
    return near_duplicates(read_corpus(spark, root, "documents"), width=2)
