"""Features of every place that recommenders and the route planner read.

All of them depend on one place only, so they are narrow maps over the wide
place table: no shuffle beyond the sort that ranks places within a province.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.clean import distance_class, tag_array
from sightline.functions.scores import clamp01, composite_score, quality_score
from sightline.operators.joins import sized_broadcast
from sightline.operators.storage import kept
from sightline.operators.topk import rank_all
from sightline.plans.places import wide_place_table
from sightline.sources.tables import read_table

# Words that join a place's tokens where its text contains them.
CONTENT_WORDS = ("历史", "建筑", "博物馆", "纪念馆", "文化", "古街", "故居", "夜游", "亲子", "遛娃",
                 "公园", "温泉", "自然", "登山", "地标", "城市漫步", "美术馆", "科技馆", "寺", "广场")
# Interests of a place: label, and the words of which its text holds at least one.
INTERESTS = {
    "历史文化": ("历史", "建筑", "故居", "博物馆", "纪念馆", "古街", "文化"),
    "自然风光": ("自然", "山水", "赏花", "登高", "公园"),
    "城市地标": ("地标", "广场", "观景", "城市漫步"),
    "主题体验": ("主题乐园", "游乐", "沉浸", "体验"),
}
TEXT_COLUMNS = ("poi_name", "city_name", "province", "region_name", "tag_list", "short_feature",
                "sight_level")


def amount(name: str) -> Column:
    """A measure as a double; a missing or negative one counts as 0."""
    return F.greatest(F.coalesce(F.col(name).cast("double"), F.lit(0.0)), F.lit(0.0))


def appeal_score() -> Column:
    """How much a place recommends itself: closeness to the centre, reviews, price, grade."""
    s, h, n = amount("comment_score"), amount("heat_score"), amount("comment_count")
    distance = distance_class("distance_level")
    points = [
        F.when(distance == "市中心", 0.12).when(distance == "近郊", 0.08),
        F.when(s >= 4.5, 0.16), F.when(h >= 7, 0.12), F.when(n >= 500, 0.10),
        F.when(F.col("is_free") == 1, 0.08),
        F.when(F.col("sight_level") == "5A", 0.08).when(F.col("sight_level") == "4A", 0.05)]
    earned = sum((F.coalesce(p, F.lit(0.0)) for p in points), F.lit(0.0))
    reviews = s / 5 * 0.55 + h / 10 * 0.25 + F.least(F.log1p(n) / 10, F.lit(0.20))
    return 0.76 * earned + 0.24 * clamp01(reviews)


def place_features(w: DataFrame) -> DataFrame:
    """``w`` with text, tokens, interests and the three scores of each place."""
    text = F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in TEXT_COLUMNS])
    names = F.filter(F.array("poi_name", "region_name", "short_feature", "sight_level"),
                     lambda x: F.length(x) >= 2)
    words = F.array_compact(F.array(*[
        F.when(F.col("place_text").contains(x), F.lit(x)) for x in CONTENT_WORDS]))
    interests = F.array_compact(F.array(*[
        F.when(F.exists(F.array(*[F.lit(x) for x in found]),
                        lambda x: F.col("place_text").contains(x)), F.lit(label))
        for label, found in INTERESTS.items()]))
    measures = [amount(c) for c in ("heat_score", "comment_score", "comment_count", "price")]
    return (w.withColumn("place_text", text).withColumn("tags", tag_array("tag_list"))
            .withColumn("tokens", F.array_sort(F.array_distinct(F.concat("tags", names, words))))
            .withColumn("interests", F.array_sort(interests))
            .withColumn("quality_score", quality_score(*measures[:3]))
            .withColumn("appeal_score", appeal_score())
            .withColumn("composite_score", composite_score(*measures)))


def place_text_features(spark: SparkSession, root: str) -> DataFrame:
    """Search text, tokens and interests of every place."""
    return place_features(wide_place_table(spark, root)).select(
        "poi_id", "place_text", "tokens", "interests")


def place_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality, appeal and composite score of every place, and its position in its province."""
    scores = place_features(wide_place_table(spark, root)).select(
        "poi_id", "province", "quality_score", "appeal_score", "composite_score")
    # One distributed sort over all places; a province's ranks start after those before it.
    ranked = kept(rank_all(scores, [
        F.asc("province"), F.desc("composite_score"), F.asc("poi_id")], "position", "bigint"))
    starts = ranked.groupBy("province").agg(F.min("position").alias("start"))
    return ranked.join(F.broadcast(starts), "province", "left").select(
        *scores.columns, (F.col("position") - F.col("start") + 1).alias("province_rank"))


def topic_words(words: DataFrame) -> DataFrame:
    """One row per topic of the word list, with its distinct words for and against."""
    word = F.trim("word")

    def pick(effect: int) -> Column:
        return F.collect_set(F.when((F.col("effect") == effect) & (word != ""), word))
    return words.groupBy("kind", "topic").agg(pick(1).alias("words_for"),
                                              pick(-1).alias("words_against"))


def topic_fit_of(features: DataFrame, words: DataFrame) -> DataFrame:
    """Fit of every place to every topic. The word list is a fixed reference table."""
    def found(words_column: str) -> Column:
        return F.size(F.filter(words_column, lambda x: F.col("place_text").contains(x)))
    hits = features.select("poi_id", "place_text").join(
        sized_broadcast(topic_words(words), 10_000), F.lit(True)).select(
        "poi_id", "kind", "topic", found("words_for").alias("good"),
        found("words_against").alias("bad"))
    theme = F.when(F.col("good") > 0, 26 + 9 * F.col("good")).otherwise(-34) - 14 * F.col("bad")
    return hits.withColumn("fit", F.when(F.col("kind") == "theme", theme)
                           .otherwise(7 * F.col("good")).cast("int"))


def place_topic_fit(spark: SparkSession, root: str) -> DataFrame:
    """Fit of every place to every travel theme and preference of the word list."""
    return topic_fit_of(place_features(wide_place_table(spark, root)),
                        read_table(spark, root, "theme_words"))
