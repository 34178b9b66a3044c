"""Lloyd's k-means with the columns of vectors and centroids split into shards.

A shard is a range of columns. Its tasks hold only that slice of the vectors
and of the centroids, so neither has to fit into one executor. Each round

1. every shard computes its part of all squared distances,
2. ``reduceByKey`` adds the parts of a vector, and the nearest centroid wins,
3. every shard averages its own columns of each cluster.

Vectors are whole numbers, so all sums are exact and do not depend on the order
in which tasks finish. Vectors travel in packs, one matrix per pack and shard.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.corpus import read_corpus, stored
from sightline.session import ship_package

DIMENSION = 64
CLUSTERS = 8
ROUNDS = 10
SEED = 3
SCALE = 1024
SHARD_COLUMNS = 16
LARGEST = 1 << 27       # 64 squared differences of such numbers still fit into 64 bits


@dataclass
class Clustering:
    """``members``: vec_id, cluster, distance; ``centroids``: one row of numbers per cluster."""
    members: DataFrame
    centroids: np.ndarray


def whole_vectors(vectors: DataFrame, dimension: int = DIMENSION, scale: int = SCALE) -> DataFrame:
    """(vec_id, cells) with each component x as floor(scale * x).

    Vectors that are NULL, of another length, or with a NULL or non-finite
    component are left out. Numbers too large for exact distances raise an error.
    """
    x: Column = F.col("embedding")
    usable = (F.size(x) == dimension) & F.forall(
        x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    cells = F.transform(x, lambda c: F.floor(c.cast("double") * scale))
    small = F.forall("cells", lambda c: F.abs(c) < LARGEST)
    return vectors.filter(usable).select("vec_id", cells.alias("cells")).withColumn(
        "cells", F.when(small, F.col("cells")).otherwise(
            F.raise_error(F.lit("components are too large for exact distances"))))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors with the smallest hashes of seed and id; fewer if there are fewer vectors."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(order, "cells").limit(clusters).collect()
    return np.array([r["cells"] for r in first], np.int64)


def packed(vectors: DataFrame, width: int) -> DataFrame:
    """(pack, shard, ids, cells): for each batch of rows one matrix per shard; ids in shard 0 only."""
    def run(batches):
        for number, batch in enumerate(batches):
            if len(batch):
                cells = np.stack(batch["cells"].to_numpy()).astype("<i4")
                shards = [cells[:, c:c + width] for c in range(0, cells.shape[1], width)]
                yield pd.DataFrame({
                    "pack": (TaskContext.get().partitionId() << 32) + number,
                    "shard": range(len(shards)),
                    "ids": [batch["vec_id"].tolist(), *[None] * (len(shards) - 1)],
                    "cells": [s.tobytes() for s in shards]})
    return vectors.mapInPandas(run, "pack long, shard int, ids array<long>, cells binary")


def partial_distances(cells: np.ndarray, slice_: np.ndarray) -> np.ndarray:
    """Squared distances over these columns, a row per vector and a column per centroid."""
    return np.stack([((cells - c) ** 2).sum(axis=1) for c in slice_], axis=1)


def cluster_sums(cells: np.ndarray, nearest: np.ndarray, clusters: int) -> np.ndarray:
    """Per cluster the sum of its vectors in these columns, and their number in a last column."""
    members = np.arange(clusters)[:, None] == nearest
    return np.column_stack([np.stack([cells[m].sum(axis=0) for m in members]), members.sum(axis=1)])


def distances(shards: RDD, centroids: np.ndarray, width: int) -> RDD:
    """(pack, distances to every centroid), added up over the shards."""
    slices = [centroids[:, c:c + width] for c in range(0, centroids.shape[1], width)]
    return shards.map(lambda r: (r[0][1], partial_distances(r[1], slices[r[0][0]]))).reduceByKey(np.add)


def moved(dealt: RDD, nearest: RDD, centroids: np.ndarray, width: int) -> np.ndarray:
    """Centroids as the exact floor of their members' means; those without members stay.

    ``dealt`` holds the shards partitioned by key. The labels are dealt alike, so
    only they move and the vectors stay where they are.
    """
    clusters, dimension = centroids.shape
    numbers = range(-(-dimension // width))
    parts = dealt.getNumPartitions()
    labels = nearest.flatMap(lambda r: [((s, r[0]), r[1]) for s in numbers]).partitionBy(parts)
    # Every task adds up its members first and hands over clusters x columns numbers.
    sums = dealt.join(labels, parts).map(
        lambda r: (r[0][0], cluster_sums(*r[1], clusters))).reduceByKeyLocally(np.add)
    new = centroids.copy()
    for shard, total in sums.items():
        held = total[:, -1] > 0
        columns = slice(shard * width, min((shard + 1) * width, dimension))
        new[held, columns] = total[held, :-1] // total[held, -1:]
    return new


def clustered(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED,
              width: int = SHARD_COLUMNS) -> Clustering:
    """Cluster the rows (vec_id, cells) of ``whole_vectors``.

    Equally near centroids: the one with the smaller number. Repeated rows count
    each time, vectors without an id take part, and an empty table gives no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    centroids = first_centroids(vectors, clusters, seed)
    packs = stored(packed(vectors, width), "vector-packs")
    if not len(centroids):
        return Clustering(packs.selectExpr("ids[0] AS vec_id", "0 AS cluster", "0L AS distance"), centroids)

    def matrix(row) -> np.ndarray:
        columns = min(width, centroids.shape[1] - row["shard"] * width)
        return np.frombuffer(row["cells"], "<i4").reshape(-1, columns).astype(np.int64)
    shards = packs.select("pack", "shard", "cells").rdd.map(
        lambda r: ((r["shard"], r["pack"]), matrix(r)))
    dealt = shards.partitionBy(shards.getNumPartitions()).persist(StorageLevel.MEMORY_AND_DISK)
    for _ in range(rounds):
        nearest = distances(shards, centroids, width).mapValues(lambda d: d.argmin(axis=1))
        centroids = moved(dealt, nearest, centroids, width)
    last = distances(shards, centroids, width).map(
        lambda r: (r[0], r[1].argmin(axis=1).tolist(), r[1].min(axis=1).tolist()))
    found = spark.createDataFrame(last, "pack long, cluster array<int>, distance array<long>")
    members = stored(packs.filter("shard = 0").join(found, "pack").select(
        F.inline(F.arrays_zip(F.col("ids").alias("vec_id"), "cluster", "distance"))), "clusters")
    dealt.unpersist()
    return Clustering(members, centroids)


def cluster_report(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's cluster and squared distance, the clusters' inertia and centroid digests."""
    found = clustered(whole_vectors(read_corpus(spark, root, "embeddings")))
    digests = [(i, ",".join(map(str, c))) for i, c in enumerate(found.centroids.tolist())]
    centroids = spark.createDataFrame(digests, "cluster int, cells string").select(
        "cluster", F.sha2("cells", 256).alias("centroid_sha256"))
    inertia = found.members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = found.members.agg(F.sum("distance").alias("inertia"))
    per_cluster = centroids.join(inertia, "cluster").crossJoin(total)      # a row per cluster
    return found.members.join(F.broadcast(per_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
