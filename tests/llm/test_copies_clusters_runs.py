"""Exact copies, clustering and repeated stretches against brute force.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sightline.llm import centroids, exact_dup, runs

TEXTS = [None, "", " \n", "a b", "ab", "a  b ", "a b", "é中🙂 x", "é中🙂x\n", "long " * 9000, "long " * 9000,
         "a\x00b", "c", "c"]


@pytest.fixture()
def documents(spark):
    def build(texts):
        return spark.createDataFrame(
            [(i, t, i % 3, "mine") for i, t in enumerate(texts)],
            "doc_id long, text string, keep_id long, content string").repartition(5)
    return build


def expected_copies(texts):
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(re.sub("[\x20\x09-\x0d]", "", text or ""), []).append(i)
    return {i: (min(g, key=lambda k: (-len(texts[k] or ""), k)), len(g),
                hashlib.sha256(content.encode()).hexdigest())
            for content, g in groups.items() for i in g}


def test_copies_equal_brute_force(documents):
    rng = random.Random(1)
    texts = TEXTS + ["".join(rng.choice("ab \n") for _ in range(rng.randint(0, 6))) for _ in range(300)]
    got = exact_dup.copies(documents(texts)).collect()
    want = expected_copies(texts)
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["digest"]) for r in got} == want
    assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in got) and len(got) == len(texts)
    single = exact_dup.single_copies(documents(texts))
    assert single.columns == ["doc_id", "text", "keep_id", "content"]
    assert {r["doc_id"] for r in single.collect()} == {keep for keep, _, _ in want.values()}


def test_texts_that_share_a_digest_stay_apart(documents):
    got = exact_dup.copies(documents(TEXTS), digest=lambda t: F.length(t).cast("string")).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in got} == {
        i: w[:2] for i, w in expected_copies(TEXTS).items()}


def test_copies_of_odd_rows(spark, documents):
    assert exact_dup.copies(documents(TEXTS).limit(0)).count() == 0
    rows = spark.createDataFrame([(None, "x"), (7, "x"), (7, "x"), (None, "only")], "doc_id long, text string")
    got = Counter((r["doc_id"], r["keep_id"], r["group_size"], r["kept"])
                  for r in exact_dup.copies(rows).collect())
    assert got == {(None, None, 1, True): 1, (None, 7, 3, False): 1, (7, 7, 3, True): 2}


def lloyd(vectors, clusters, rounds, seed):
    """Plain Lloyd over {id: list of whole numbers}."""
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    centres = [vectors[i] for i in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres))
    for _ in range(rounds):
        found = {i: nearest(v)[1] for i, v in vectors.items()}
        for k in range(len(centres)):
            own = [vectors[i] for i in vectors if found[i] == k]
            if own:
                centres[k] = [sum(c) // len(own) for c in zip(*own)]
    return {i: nearest(v)[::-1] for i, v in vectors.items()}, centres


@pytest.mark.parametrize("width", [2, 3, 5])
def test_clusters_equal_plain_lloyd(spark, width):
    rng = np.random.default_rng(width)
    kinds = rng.normal(0, 1, (6, 5))
    rows = {i: (kinds[i % 6] + rng.normal(0, 0.6, 5)).astype(np.float32).tolist() for i in range(200)}
    rows |= {i: rows[3] for i in range(200, 260)}       # many equal vectors
    odd = [(900, None), (901, [1.0] * 4), (902, [1.0, None, 1.0, 1.0, 1.0]),
           (903, [float("nan")] + [1.0] * 4), (904, [float("-inf")] + [1.0] * 4)]
    table = spark.createDataFrame([(i, v, 0) for i, v in [*rows.items(), *odd]],
                                  "vec_id long, embedding array<float>, cluster int").repartition(3)
    got = centroids.clustered(centroids.whole_vectors(table, dimension=5), 7, 4, 3, width)
    members, centres = lloyd({i: [int(np.floor(1024 * np.float64(np.float32(x)))) for x in v]
                              for i, v in rows.items()}, 7, 4, 3)
    assert got.centroids.tolist() == centres
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in got.members.collect()} == members


def test_clusters_of_few_and_too_large_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    few = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0]), (None, [9.0, 1.0])], schema)
    got = centroids.clustered(centroids.whole_vectors(few, 2), 8, 2).members.collect()
    assert len(got) == 3 and all(r["distance"] == 0 for r in got)
    assert centroids.clustered(centroids.whole_vectors(few.limit(0), 2)).members.count() == 0
    with pytest.raises(Exception, match="too large"):
        centroids.whole_vectors(spark.createDataFrame([(1, [1e30, 0.0])], schema), 2).collect()


def brute_runs(words):
    found = []
    for q in range(1, len(words)):
        start = 0
        while start < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            stretch = words[start:end + q]
            if end > start and len(stretch) >= max(6, 4 * q) and not any(
                    stretch[p:] == stretch[:-p] for p in range(1, q)):
                found.append((start, len(stretch), q))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    rng = random.Random(3)
    for _ in range(300):
        texts = [[w for _ in range(rng.randint(0, 4)) for w in
                  [rng.choice("abc") for _ in range(rng.randint(1, 7))] * rng.randint(1, 8)]
                 for _ in range(rng.randint(0, 5))]
        assert runs.repeated_runs(texts) == [brute_runs(t) for t in texts]


def test_one_word_written_very_often_is_one_run():
    assert runs.repeated_runs([["x"] * 200_000]) == [[(0, 200_000, 1)]]


def test_run_report_and_shortened_texts(documents):
    texts = [None, "", "one two", "so " + "ha ho " * 5 + "end", "a a a a a a  b b b b b b b", "x\ty"]
    rows = {r["doc_id"]: r for r in runs.run_report(documents(texts)).collect()}
    assert [rows[i]["n_runs"] for i in range(6)] == [0, 0, 0, 1, 2, 0]
    assert (rows[3]["start"], rows[3]["length"], rows[3]["period"], rows[3]["exponent_milli"]) == (1, 10, 2, 5000)
    assert (rows[4]["start"], rows[4]["length"], rows[4]["exponent_milli"]) == (6, 7, 7000)
    assert rows[0]["start"] is None and rows[0]["runs_sha256"] == hashlib.sha256(b"").hexdigest()
    assert rows[4]["runs_sha256"] == hashlib.sha256(b"0,6,1\n6,7,1\n").hexdigest()
    assert rows[3]["collapsed_sha256"] == hashlib.sha256(b"so ha ho end").hexdigest()
    short = {r["doc_id"]: r["text"] for r in runs.without_repetition(documents(texts)).collect()}
    assert short == {0: None, 1: "", 2: "one two", 3: "so ha ho end", 4: "a b", 5: "x\ty"}
    assert runs.run_report(documents(texts).limit(0)).count() == 0
