"""Neighbours by tag overlap: the k places of a group whose tag sets are most alike."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.operators.blocks import best_columns, compared_in_blocks, jaccard
from sightline.operators.storage import kept
from sightline.operators.topk import top_n_per_group


def tag_jaccard_top(places: DataFrame, group: str, key: str, tags: str, k: int,
                    shared_max: int = 6, shared_sep: str = "、") -> DataFrame:
    """(source, rank, target, jaccard, shared) with rank 1..k per source.

    Only pairs sharing at least one tag; order jaccard descending, then target
    key ascending. ``shared`` joins the first ``shared_max`` common tags in
    code-point order.
    """
    p = kept(places.where(F.col(group).isNotNull() & (F.size(tags) > 0)).select(
        F.col(group).alias("scope"), F.col(key).alias("id"), F.array_distinct(tags).alias("tags")))
    keyed = p.select("scope", "id", F.transform("tags", lambda x: F.xxhash64(x)).alias("keys"))

    def most_alike(s: pd.DataFrame, t: pd.DataFrame) -> pd.DataFrame:
        if s.empty or t.empty:
            return pd.DataFrame(columns=["s_key", "t_key", "jaccard"])
        source, target = s["id"].to_numpy(), t["id"].to_numpy()
        alike = jaccard(s["keys"], t["keys"])
        score = np.where((alike > 0) & (source[:, None] != target[None, :]), alike, -1)
        i, j = best_columns(score, target, k)
        return pd.DataFrame({"s_key": source[i], "t_key": target[j], "jaccard": alike[i, j]})
    found = compared_in_blocks(keyed, keyed, "id", most_alike, "s_key bigint, t_key bigint, jaccard double")
    top = top_n_per_group(found, ["s_key"], [F.desc("jaccard"), F.asc("t_key")], k, "rank")
    named = (top.join(p.select(F.col("id").alias("s_key"), F.col("tags").alias("s_tags")), "s_key")
             .join(p.select(F.col("id").alias("t_key"), F.col("tags").alias("t_tags")), "t_key"))
    common = F.array_sort(F.array_intersect("s_tags", "t_tags"))
    return named.select("s_key", "rank", "t_key", "jaccard",
                        F.array_join(F.slice(common, 1, shared_max), shared_sep).alias("shared"))
