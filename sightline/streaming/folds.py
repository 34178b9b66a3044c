"""Structured Streaming folds over the event tables.

The changed rows of every batch are merged by key into a target table through
``foreachBatch``. The target is a keyed change log: each micro-batch writes its
changed rows under ``batch_id=N`` (overwriting that folder only, so a batch
replayed after a failure rewrites the same rows), now and then the log is merged
into a base table, and readers take the newest row per key. Progress lives in the
checkpoint folder, so a stopped query resumes where it left off without losing or
double-counting events. Figures per day keep no stream state at all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.plans.flow import defaults, parsed_date, reject_reason
from sightline.plans.ratings import merge_ratings, rating_events
from sightline.plans.visitors import profile_columns
from sightline.session import shared_dir
from sightline.sources.releases import publish, read_or_empty, released, visible_release
from sightline.sources.tables import SCHEMAS, table_path

BATCH_COL = "batch_id"
MERGE_EVERY = 50      # batches


# --- sources and sinks -----------------------------------------------------------

def stream_path(path: str) -> str:
    """A file-stream path for a table that may be a single Parquet file.

    The streaming file source needs a folder or a glob; wrapping the last
    character in a class turns a file path into a one-file glob.
    """
    p = path.rstrip("/")
    return p[:-1] + "[" + p[-1] + "]" if p.endswith(".parquet") else p


def read_stream(spark: SparkSession, path: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def upsert_batch(target: str, keys: Sequence[str],
                 merge_every: int = MERGE_EVERY) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing a batch's changed rows under its batch id.

    Every ``merge_every`` batches the change log is merged into a base table sorted
    by key, so that readers have few batches to go over. Readers switch to a new base
    only when it is complete.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{target}/{BATCH_COL}={batch_id}")
        spark = df.sparkSession
        if (batch_id + 1) % merge_every == 0 and visible_release(spark, base_of(target)) < batch_id:
            merged = latest_by_key(spark, target, keys).repartitionByRange(*keys).sortWithinPartitions(*keys)
            publish(spark, base_of(target), batch_id, [("rows", merged)])
    return write


def base_of(target: str) -> str:
    """Folder of the merged table beside the change log ``target``."""
    return target.rstrip("/") + "-base"


def latest_by_key(spark: SparkSession, target: str, keys: Sequence[str],
                  schema: str = "") -> DataFrame:
    """Current table: the newest row of each key in the base table and the batches after it."""
    merged_to = visible_release(spark, base_of(target))
    log = read_or_empty(spark, target, f"{schema}, {BATCH_COL} int").where(F.col(BATCH_COL) > merged_to)
    if merged_to >= 0:
        log = log.unionByName(released(spark, base_of(target), "rows").withColumnRenamed("release", BATCH_COL))
    value_cols = [c for c in log.columns if c not in (*keys, BATCH_COL)]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.col(BATCH_COL)).alias("v"))
    return latest.select(*keys, "v.*")


def recount_days(target: str, keys: Sequence[str],
                 summarise: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """foreachBatch function for figures per day that late rows may still change.

    Rows are stored in the order of ``day``. A batch reads the stored rows of the days that it
    touches and counts these days anew. Nothing is kept as stream state, a late row
    costs one day's work, and a replayed batch gives the same figures.
    """
    upsert, stored = upsert_batch(target, keys), target.rstrip("/") + "-rows"

    def write(df: DataFrame, batch_id: int) -> None:
        spark, own = df.sparkSession, f"{stored}/{BATCH_COL}={batch_id}"
        # Sorted by day, so that later reads skip the files and row groups of other days.
        df.where("day IS NOT NULL").repartitionByRange("day").sortWithinPartitions("day").write.mode(
            "overwrite").parquet(own)
        days = [r["day"] for r in read_or_empty(spark, own, "day date").select("day").distinct().collect()]
        if days:        # calendar days, few whatever the number of rows
            rows = spark.read.parquet(stored).where(F.col("day").isin(days) & (F.col(BATCH_COL) <= batch_id))
            upsert(summarise(rows.drop(BATCH_COL)), batch_id)
    return write


def run_available(df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
                  mode: str = "update") -> None:
    """Process everything the source holds now, then stop."""
    q = (df.writeStream.outputMode(mode).foreachBatch(sink)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def stream_dirs(spark: SparkSession, name: str, source: str, out_dir: str | None):
    """(target, checkpoint) folders of a fold, distinct per source location."""
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    base = (out_dir.rstrip("/") if out_dir else shared_dir(spark) + "/streams") + f"/{name}-{tag}"
    return f"{base}/table", f"{base}/checkpoint"


# --- comment profile ---------------------------------------------------------------

PROFILE_SCHEMA = "user_id bigint, visit_count bigint, active_score double, segment_name string"


def run_comment_profiles(spark: SparkSession, source: str, target: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Count distinct comments per user; a comment id seen again is ignored."""
    events = read_stream(spark, source, "poi_comments", max_files_per_trigger)
    counts = (events.select("comment_id", "user_id").dropDuplicates(["comment_id"])
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("n")))
    run_available(counts, upsert_batch(target, ["user_id"]), checkpoint)


def read_comment_profiles(spark: SparkSession, target: str) -> DataFrame:
    counts = latest_by_key(spark, target, ["user_id"], "user_id bigint, n bigint")
    return counts.select("user_id", *profile_columns(F.col("n")))


def comment_profile_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per-user behaviour profile folded from the comment stream."""
    source = table_path(root, "poi_comments")
    target, checkpoint = stream_dirs(spark, "comment_profile", source, out_dir)
    run_comment_profiles(spark, source, target, checkpoint)
    return read_comment_profiles(spark, target)


# --- first favourite per (user, place) ----------------------------------------------

FAVOURITE_SCHEMA = ("user_id bigint, poi_id bigint, event_id bigint, created_at timestamp, "
                    "poi_name string")


def run_favorite_dedup(spark: SparkSession, source: str, target: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Earliest favourite event per pair (ties: smaller event id); replays change nothing."""
    events = read_stream(spark, source, "favorite_events", max_files_per_trigger)
    first = events.groupBy("user_id", "poi_id").agg(F.min_by(
        F.struct("event_id", "created_at", "poi_name"),
        F.struct("created_at", "event_id")).alias("f")).select("user_id", "poi_id", "f.*")
    run_available(first, upsert_batch(target, ["user_id", "poi_id"]), checkpoint)


def favorite_dedup_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The first favourite of each (user, place) from the favourite event stream."""
    source = table_path(root, "favorite_events")
    target, checkpoint = stream_dirs(spark, "favorite_dedup", source, out_dir)
    run_favorite_dedup(spark, source, target, checkpoint)
    return latest_by_key(spark, target, ["user_id", "poi_id"], FAVOURITE_SCHEMA)


# --- rating table ----------------------------------------------------------------------

RATING_SCHEMA = "user_id bigint, poi_id bigint, rating double"


def run_rating_upsert(spark: SparkSession, favourites: str, comments: str, target: str,
                      checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Greatest rating per (user, place) over both event streams."""
    fav = read_stream(spark, favourites, "favorite_events", max_files_per_trigger)
    com = read_stream(spark, comments, "poi_comments", max_files_per_trigger)
    run_available(merge_ratings(rating_events(fav, com)), upsert_batch(target, ["user_id", "poi_id"]),
                  checkpoint)


def rating_upsert_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The recommender's rating table kept current from favourite and comment events."""
    fav, com = table_path(root, "favorite_events"), table_path(root, "poi_comments")
    target, checkpoint = stream_dirs(spark, "rating_upsert", fav + "|" + com, out_dir)
    run_rating_upsert(spark, fav, com, target, checkpoint)
    return latest_by_key(spark, target, ["user_id", "poi_id"], RATING_SCHEMA)


# --- daily comment counts ------------------------------------------------------------------

def comments_per_day(rows: DataFrame) -> DataFrame:
    return rows.groupBy("day", "rating").agg(F.count_distinct("comment_id").alias("comment_count"),
                                             F.count_distinct("user_id").alias("user_count"))


def run_comment_daily(spark: SparkSession, source: str, target: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Comments and commenters per day and rating, however late a comment arrives."""
    events = read_stream(spark, source, "poi_comments", max_files_per_trigger)
    rows = events.select("comment_id", "user_id", "rating", F.to_date("created_at").alias("day"))
    run_available(rows, recount_days(target, ["day", "rating"], comments_per_day), checkpoint)


def read_comment_daily(spark: SparkSession, target: str) -> DataFrame:
    return latest_by_key(spark, target, ["day", "rating"],
                         "day date, rating int, comment_count bigint, user_count bigint")


def comment_daily_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Daily comment and commenter counts per rating from the comment stream."""
    source = table_path(root, "poi_comments")
    target, checkpoint = stream_dirs(spark, "comment_daily", source, out_dir)
    run_comment_daily(spark, source, target, checkpoint)
    return read_comment_daily(spark, target)


# --- city daily flow --------------------------------------------------------------------------

def run_flow_city_daily(spark: SparkSession, source: str, target: str, quarantine: str,
                        checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Clean the flow feed as a stream and total the valid rows per city and day.

    Rejected rows go to the quarantine folder through the exactly-once file sink.
    """
    raw = read_stream(spark, source, "flow_daily", max_files_per_trigger)
    tagged = raw.withColumn("reject_reason", reject_reason())
    rejected = (tagged.where(F.col("reject_reason").isNotNull()).writeStream
                .format("parquet").option("path", quarantine)
                .option("checkpointLocation", checkpoint + "/quarantine")
                .trigger(availableNow=True).start())
    valid = tagged.where(F.col("reject_reason").isNull()).drop("reject_reason")
    run_available(valid.withColumn("day", parsed_date("date")),
                  recount_days(target, ["city_name", "date"], flow_per_city), checkpoint + "/sums")
    rejected.awaitTermination()


def flow_per_city(rows: DataFrame) -> DataFrame:
    """Daily totals per city; exact repeats of a raw row count once."""
    return defaults(rows.select(*SCHEMAS["flow_daily"].names).distinct()).groupBy("city_name", "date").agg(
        F.sum("flow").alias("total_flow"), F.count_distinct("poi_id").alias("poi_count"),
        F.count(F.lit(1)).alias("row_count"))


def read_flow_city_daily(spark: SparkSession, target: str) -> DataFrame:
    return latest_by_key(spark, target, ["city_name", "date"],
                         "city_name string, date date, total_flow double, poi_count bigint, row_count bigint")


def flow_city_daily_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Running daily visitor totals per city from the flow feed read as a stream."""
    source = table_path(root, "flow_daily")
    target, checkpoint = stream_dirs(spark, "flow_city_daily", source, out_dir)
    quarantine = target.rsplit("/", 1)[0] + "/quarantine"
    run_flow_city_daily(spark, source, target, quarantine, checkpoint)
    return read_flow_city_daily(spark, target)
