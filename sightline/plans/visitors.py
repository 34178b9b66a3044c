"""Accounts, comments and visitor portraits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.functions.clean import half_up
from sightline.operators.topk import top_n, top_n_per_group
from sightline.sources.tables import read_table

TOURIST = "tourist"
OPERATOR = "operator"


def tourists(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "app_users").where(F.col("role") == TOURIST)


def tourist_cities(spark: SparkSession, root: str) -> DataFrame:
    """The 15 home cities with the most tourist accounts."""
    counts = tourists(spark, root).groupBy("city_name").agg(
        F.count(F.lit(1)).alias("user_count"))
    return (counts.orderBy(F.desc("user_count"), F.asc_nulls_last("city_name")).limit(15))


def age_band():
    a = F.col("age")
    return (F.when(a < 23, "18-22岁").when(a < 31, "23-30岁").when(a < 41, "31-40岁")
            .otherwise("41岁以上"))


def age_groups(spark: SparkSession, root: str) -> DataFrame:
    """Tourist accounts per age band (a missing age counts in the oldest band)."""
    return (tourists(spark, root).groupBy(age_band().alias("age_group"))
            .agg(F.count(F.lit(1)).alias("user_count")))


def role_split(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that are operators and all the others, both rows always present."""
    users = read_table(spark, root, "app_users")
    c = users.agg(F.count_if(F.col("role") == OPERATOR).alias("operator"),
                  F.count(F.lit(1)).alias("all"))
    return c.select(F.explode(F.array(
        F.struct(F.lit("operator").alias("role_group"), F.col("operator").alias("user_count")),
        F.struct(F.lit("other").alias("role_group"),
                 (F.col("all") - F.col("operator")).alias("user_count")))).alias("r")
    ).select("r.*")


def preference_portrait(spark: SparkSession, root: str) -> DataFrame:
    """Tourist accounts per stated travel preference."""
    parts = F.filter(F.transform(F.split("travel_preference", ","), lambda x: F.trim(x)),
                     lambda x: x != "")
    # An account naming a preference twice still counts once for it.
    prefs = tourists(spark, root).select("user_id", F.explode(F.array_distinct(parts))
                                         .alias("preference"))
    return prefs.groupBy("preference").agg(F.count(F.lit(1)).alias("user_count"))


def comment_cities(spark: SparkSession, root: str) -> DataFrame:
    """The 12 cities with the most comments and their mean rating."""
    c = read_table(spark, root, "poi_comments").groupBy("city_name").agg(
        F.count(F.lit(1)).alias("comment_count"), half_up(F.avg("rating"), 1).alias("avg_rating"))
    return c.orderBy(F.desc("comment_count"), F.asc_nulls_last("city_name")).limit(12)


def comment_totals(spark: SparkSession, root: str) -> DataFrame:
    """Comments, commenting users and mean rating over all stored comments."""
    return read_table(spark, root, "poi_comments").agg(
        F.count(F.lit(1)).alias("comment_count"),
        F.count_distinct("user_id").alias("comment_user_count"),
        half_up(F.avg("rating"), 1).alias("avg_rating"))


def commenters_per_city_approx(spark: SparkSession, root: str) -> DataFrame:
    """Comments per city (exact) and distinct commenters (HyperLogLog++, ~1% error)."""
    return read_table(spark, root, "poi_comments").groupBy("city_name").agg(
        F.count(F.lit(1)).alias("comment_count"),
        F.approx_count_distinct("user_id", 0.01).alias("approx_users"))


def user_activity(spark: SparkSession, root: str) -> DataFrame:
    """The 200 newest accounts with their distinct favourite places and comments.

    Each side is aggregated per user before the join, so a user with many
    favourites and many comments never multiplies into favourites × comments rows.
    """
    users = read_table(spark, root, "app_users")
    newest = top_n(users, [F.desc("created_at"), F.desc("user_id")], 200, "_r")
    shown = F.broadcast(newest.select("user_id"))        # the events of all others are skipped

    def counted(table: str, key: str, name: str) -> DataFrame:
        return read_table(spark, root, table).join(shown, "user_id", "left_semi").groupBy("user_id").agg(
            F.count_distinct(key).alias(name))
    fav = counted("favorite_events", "poi_id", "favorite_count")
    com = counted("poi_comments", "comment_id", "comment_count")
    return (newest.join(fav, "user_id", "left").join(com, "user_id", "left").select(
        "user_id", "username", "role", "city_name", "created_at",
        F.coalesce("favorite_count", F.lit(0)).alias("favorite_count"),
        F.coalesce("comment_count", F.lit(0)).alias("comment_count")))


def unique_comments(spark: SparkSession, root: str) -> DataFrame:
    """Comments with repeated rows kept once (rows sharing a comment_id are copies)."""
    return read_table(spark, root, "poi_comments").dropDuplicates(["comment_id"])


def comment_thread(spark: SparkSession, root: str) -> DataFrame:
    """Each place's first 80 comments in thread order, with the author's nickname.

    The per-place limit is applied before the nickname lookup, and Spark
    trims each place to 80 rows map-side, so a place holding a large share
    of all comments is cut down before the shuffle.
    """
    c = unique_comments(spark, root)
    thread_key = F.coalesce("parent_id", "comment_id")
    order = [thread_key.desc(), F.col("parent_id").isNotNull().asc(), F.asc("created_at"),
             F.asc("comment_id")]
    top = top_n_per_group(c, ["poi_id"], order, 80, "pos")
    names = read_table(spark, root, "app_users").select("user_id", "nickname")
    return top.join(names, "user_id", "left").select(
        "poi_id", "pos", "comment_id", "user_id", "nickname", "rating", "content", "created_at",
        "parent_id")


# --- behaviour profile from comments ------------------------------------------------

FIRST_SCORE, STEP, CAP, ACTIVE_AT = 35.0, 3.0, 100.0, 70.0
# Segment names: highly active commenter, commenter.
HIGH_SEGMENT, BASE_SEGMENT = "高活跃互动型", "评论互动型"


def profile_columns(n):
    """visit_count and active_score for n comments, and the segment from the score."""
    score = F.least(F.lit(CAP), F.lit(FIRST_SCORE) + F.lit(STEP) * (n - 1))
    return [n.cast("long").alias("visit_count"), score.cast("double").alias("active_score"),
            F.when(score >= ACTIVE_AT, HIGH_SEGMENT).otherwise(BASE_SEGMENT).alias("segment_name")]


def comment_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Per commenting user: visit count, activity score and segment (batch form)."""
    counts = unique_comments(spark, root).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("user_id", *profile_columns(F.col("n")))


def segment_portrait_of(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy("segment_name").agg(
        F.count(F.lit(1)).alias("user_count"),
        half_up(F.avg("active_score"), 1).alias("avg_active_score"))


def segment_portrait(spark: SparkSession, root: str) -> DataFrame:
    """Users and mean activity score per behaviour segment."""
    return segment_portrait_of(comment_profiles(spark, root))


# --- word cloud ---------------------------------------------------------------------

CLOUD_SIZE = 36
NEWEST_COMMENTS = 300
COMMON_SHARE = 0.2       # words in more of the comments than this say nothing about travel
LARGEST_FONT, SMALLEST_FONT = 100, 12


def word_cloud(spark: SparkSession, root: str) -> DataFrame:
    """The terms that travellers use most, with a font size.

    Four sources count alike: stated preferences, home cities, the travel words of the
    word list in the newest comments, and other words there. A term's weight is the sum
    of its shares of each source, in thousandths.
    """
    comments = top_n(read_table(spark, root, "poi_comments").where(F.trim("content") != ""),
                     [F.desc("created_at"), F.desc("comment_id")], NEWEST_COMMENTS, "comment").select(
        "comment", "content")
    travel_words = read_table(spark, root, "theme_words").select(F.trim("word").alias("term")).where(
        "term <> ''").distinct()
    written = comments.join(F.broadcast(travel_words), F.col("content").contains(F.col("term")))
    tokens = comments.select("comment", F.explode(F.array_distinct(
        F.split("content", r"[^\p{L}\p{N}]+"))).alias("term")).where(F.length("term") > 1)

    def counted(rows: DataFrame) -> DataFrame:
        return rows.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    sources = [preference_portrait(spark, root).select(F.col("preference").alias("term"), F.col("user_count").alias("n")),
               tourist_cities(spark, root).select(F.trim("city_name").alias("term"), F.col("user_count").alias("n")),
               counted(written), counted(tokens).where(F.col("n") <= COMMON_SHARE * NEWEST_COMMENTS)]
    shares = None
    for source in sources:
        whole = source.agg(F.sum("n").alias("whole"))          # one row
        part = source.crossJoin(F.broadcast(whole)).select("term", (1000 * F.col("n") / F.col("whole")).alias("share"))
        shares = part if shares is None else shares.unionByName(part)
    weights = shares.where("term <> ''").groupBy("term").agg(F.round(F.sum("share"), 3).alias("weight"))
    top = top_n(weights, [F.desc("weight"), F.asc("term")], CLOUD_SIZE, "rank_no")
    largest = F.max("weight").over(Window.partitionBy())        # of at most CLOUD_SIZE rows
    size = SMALLEST_FONT + (LARGEST_FONT - SMALLEST_FONT) * F.sqrt(F.col("weight") / largest)
    return top.select("rank_no", "term", "weight", F.round(size).cast("int").alias("display_weight"))


def favorite_places(spark: SparkSession, root: str) -> DataFrame:
    """Favourite events resolved to catalogue places with their current attributes.

    An event's place is found by poi_id; when the id is not in the catalogue,
    by its (trimmed name, trimmed city) — the smallest poi_id among places
    sharing that pair. Events that match neither keep their own fields with
    matched_by NULL. Both lookups are equi-joins on keys that are unique on
    the catalogue side, so no event row is multiplied.
    """
    from sightline.plans.places import wide_place_table

    w = wide_place_table(spark, root).select(
        "poi_id", "poi_name", "city_name", "province", "region_name", "heat_score",
        "comment_score")
    fav = read_table(spark, root, "favorite_events")
    by_id = w.select(*[F.col(c).alias(f"i_{c}") for c in w.columns])
    by_name = (w.where(F.col("poi_name").isNotNull() & F.col("city_name").isNotNull())
               .groupBy(F.trim("poi_name").alias("n_name"), F.trim("city_name").alias("n_city"))
               .agg(F.min_by(F.struct(*w.columns), F.col("poi_id")).alias("n")))
    j = (fav.join(by_id, fav["poi_id"] == F.col("i_poi_id"), "left")
         .join(by_name, (F.col("i_poi_id").isNull()) & (F.trim(fav["poi_name"]) == F.col("n_name"))
               & (F.trim(fav["city_name"]) == F.col("n_city")), "left"))

    def pick(c: str):
        return F.coalesce(F.col(f"i_{c}"), F.col(f"n.{c}"))
    return j.select(
        "event_id", "user_id", fav["created_at"],
        F.coalesce(pick("poi_id"), fav["poi_id"]).alias("poi_id"),
        F.coalesce(pick("poi_name"), fav["poi_name"]).alias("poi_name"),
        F.coalesce(pick("city_name"), fav["city_name"]).alias("city_name"),
        F.coalesce(pick("province"), fav["province"]).alias("province"),
        F.coalesce(pick("region_name"), fav["region_name"]).alias("region_name"),
        pick("heat_score").alias("heat_score"), pick("comment_score").alias("comment_score"),
        F.when(F.col("i_poi_id").isNotNull(), "id").when(F.col("n").isNotNull(), "name_city")
        .alias("matched_by"))
