"""Streaming folds: stream result equals the batch result, across a stop and restart.

Each event table is split into several files; the fold first sees only
some of them, is stopped, then restarted on the same checkpoint after the
rest arrive, and once more with nothing new. Replayed files (copies of
already-seen events) must change nothing.
"""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from sightline.compare import diff_rows
from sightline.plans.visitors import comment_profiles, unique_comments
from sightline.sources.tables import read_table, table_path
from sightline.streaming import folds

from conftest import data_root

ROOT = data_root("odd")


def split_files(spark, table: str, folder: str, parts: int = 4, root: str = ROOT) -> list[str]:
    """Write the table as ``parts`` files of consecutive rows (arrival order kept)."""
    from pyspark.sql import Window
    df = read_table(spark, root, table).withColumn("_id", F.monotonically_increasing_id())
    df = df.withColumn("_p", F.ntile(parts).over(Window.orderBy("_id")) - 1).drop("_id")
    staging = folder + "/staging"
    df.write.partitionBy("_p").parquet(staging)
    out = []
    for i in range(parts):
        sub = f"{staging}/_p={i}"
        files = sorted(f for f in os.listdir(sub) if f.endswith(".parquet"))
        for j, f in enumerate(files):
            out.append((f"{sub}/{f}", f"{table}-{i}-{j}.parquet"))
    return out


def arrive(files, inbox: str, upto: int | None = None, replay: bool = False) -> None:
    """Copy files into the inbox; modification times follow list order (arrival order)."""
    import time
    os.makedirs(inbox, exist_ok=True)
    base = time.time()
    for i, (src, name) in enumerate(files[:upto]):
        dst = f"{inbox}/{'again-' if replay else ''}{name}"
        if not os.path.exists(dst):
            shutil.copyfile(src, dst)
            os.utime(dst, (base + i, base + i))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_comment_profiles_restart(spark, scratch):
    files = split_files(spark, "poi_comments", scratch)
    inbox, target, ck = scratch + "/in", scratch + "/profile", scratch + "/ck"
    arrive(files, inbox, upto=2)
    folds.run_comment_profiles(spark, inbox, target, ck, max_files_per_trigger=1)
    partial = folds.read_comment_profiles(spark, target).count()
    arrive(files, inbox)
    arrive(files, inbox, upto=1, replay=True)
    folds.run_comment_profiles(spark, inbox, target, ck, max_files_per_trigger=1)
    folds.run_comment_profiles(spark, inbox, target, ck)
    got = folds.read_comment_profiles(spark, target)
    assert partial <= got.count()
    assert not diff_rows(rows(got), rows(comment_profiles(spark, ROOT)))


def test_favorite_dedup_keeps_earliest(spark, scratch):
    files = split_files(spark, "favorite_events", scratch)
    inbox, target, ck = scratch + "/in", scratch + "/fav", scratch + "/ck"
    arrive(list(reversed(files)), inbox)  # later files first: late rows arrive last
    folds.run_favorite_dedup(spark, inbox, target, ck, max_files_per_trigger=1)
    got = folds.latest_by_key(spark, target, ["user_id", "poi_id"], folds.FAVOURITE_SCHEMA)
    fav = read_table(spark, ROOT, "favorite_events")
    want = fav.groupBy("user_id", "poi_id").agg(F.min_by(
        F.struct("event_id", "created_at", "poi_name"), F.struct("created_at", "event_id"))
        .alias("f")).select("user_id", "poi_id", "f.*")
    assert not diff_rows(rows(got), rows(want))


def test_late_comments_count_on_their_own_day(spark, scratch):
    files = split_files(spark, "poi_comments", scratch)      # arrives in no order at all
    inbox, target, ck = scratch + "/in", scratch + "/daily", scratch + "/ck"
    arrive(files, inbox, upto=2)
    folds.run_comment_daily(spark, inbox, target, ck, max_files_per_trigger=1)
    arrive(files, inbox)
    arrive(files, inbox, upto=1, replay=True)
    folds.run_comment_daily(spark, inbox, target, ck, max_files_per_trigger=1)
    got = folds.read_comment_daily(spark, target)
    want = unique_comments(spark, ROOT).groupBy(F.to_date("created_at").alias("day"), "rating").agg(
        F.count(F.lit(1)).alias("comment_count"), F.count_distinct("user_id").alias("user_count"))
    assert not diff_rows(rows(got), rows(want))


def test_merged_log_reads_like_the_whole_log(spark, scratch):
    keys, target = ["k"], scratch + "/log"
    write = folds.upsert_batch(target, keys, merge_every=3)
    want = {}
    for batch in range(8):
        changed = {k: 10 * batch + k for k in range(batch % 4, 9, 2)}
        want |= changed
        df = spark.createDataFrame(list(changed.items()), "k long, v long")
        write(df, batch)
        write(df, batch)        # replayed after a failure
        assert dict(rows(folds.latest_by_key(spark, target, keys))) == want
    assert folds.visible_release(spark, folds.base_of(target)) == 5


def test_single_file_table_path_streams(spark):
    assert folds.stream_path(table_path("/x/y", "poi_comments")) == "/x/y/poi_comments.parque[t]"
