"""Day-by-day routes for travel plans, and flattening them into plan items.

Many plans ask for the same thing, so places are scored once per distinct wish
(city, theme, preference, budget tier) and not per plan. Each wish keeps a short
list: a place that has enough better and no dearer places of its own tag before
it can never be chosen. A plan then walks the short list of its wish within its
ticket budget and its limit per tag. Everything runs as column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.functions.scores import has_coordinates, haversine_km
from sightline.operators.joins import sized_broadcast
from sightline.operators.storage import kept
from sightline.plans.features import place_features, topic_fit_of
from sightline.plans.places import wide_place_table
from sightline.plans.trips import budget_columns, plan_days
from sightline.sources.tables import read_table

# Stops a day: wishes for a packed tour, for an easy one, and all others.
PACKED, EASY = ("特种兵",), ("亲子", "轻松", "休闲")
STOPS_PACKED, STOPS_EASY, STOPS_USUAL = 4, 2, 3
# Most places of one main tag in a plan: short trips (up to two days) and longer ones.
TAG_LIMIT_SHORT, TAG_LIMIT_LONG = 1, 2
# Points that each yuan of ticket price costs a place, by budget tier.
PRICE_BURDEN = {"low": 0.15, "mid": 0.05, "high": 0.0}
MAX_DAYS = 7          # longer plans get a route for their first week
NO_TAG = "综合"   # "general"
# Ways to travel between stops: km an hour, minutes of waiting, fare in yuan and yuan a km.
TRAVEL = {"步行": (4.5, 0, 0.0, 0.0), "公共交通": (22.0, 10, 2.0, 0.3), "出租车": (32.0, 5, 11.0, 2.5),
          "城际列车": (110.0, 45, 15.0, 0.45)}
PATIENCE = 45                       # minutes that a cheap leg may take
DAY_BEGINS, DAY_ENDS = 9, 20        # hours between which the stops of a day are spread
WISH = ["plan_city", "theme", "preference", "budget_level"]
ROWS_A_TASK = 250_000  # places, counted once per wish, that a task ranks on average


def plan_city(plans: DataFrame, city_dim: DataFrame) -> DataFrame:
    """Official city of each plan's destination: exact name, alias, or a name it starts with.

    The city list is a fixed-size reference table, so the prefix match is a
    broadcast join; the longest matching name wins.
    """
    names = city_dim.select(F.col("city_name").alias("_name"), F.coalesce(
        "parent_city", "city_name").alias("_official"))
    dest = F.trim(F.coalesce("destination", F.lit("")))
    m = plans.join(sized_broadcast(names), dest.startswith(F.col("_name")), "left")
    best = Window.partitionBy("plan_id").orderBy(F.length("_name").desc_nulls_last(),
                                                 F.asc("_name"))
    return (m.withColumn("_r", F.row_number().over(best)).where("_r = 1")
            .drop("_r", "_name").withColumnRenamed("_official", "plan_city"))


def first_named(text: Column, topics: str) -> Column:
    """The topic of the array ``topics`` that comes first in a free text ('' when none does)."""
    found = F.filter(topics, lambda t: text.contains(t))
    places = F.transform(found, lambda t: F.struct(F.position(t, text).alias("at"), t.alias("topic")))
    return F.coalesce(F.array_min(places)["topic"], F.lit(""))


def plan_settings(spark: SparkSession, root: str) -> DataFrame:
    """Per plan: its wish, days, number of stops, and limits on tickets and tags.

    Theme and preference are topics of the word list, taken from the plan's
    request first, then from its title and note or the owner's profile.
    """
    plans = read_table(spark, root, "travel_plans")
    users = read_table(spark, root, "app_users").select("user_id", "travel_preference")
    requests = read_table(spark, root, "plan_requests").select(
        "plan_id", F.col("theme").alias("asked_theme"), F.col("preference").alias("asked_preference"))
    words = read_table(spark, root, "theme_words")
    # One row: the topics of the fixed word list as two arrays.
    topics = words.agg(*[F.collect_set(F.when(F.col("kind") == k, F.col("topic"))).alias(f"{k}_topics")
                         for k in ("theme", "preference")])
    p = (plan_city(plans, read_table(spark, root, "city_dim")).join(users, "user_id", "left")
         .join(requests, "plan_id", "left").join(F.broadcast(topics), F.lit(True)))
    about = F.concat_ws(" ", "asked_theme", "title", "note")
    liked = F.concat_ws(" ", "asked_preference", "travel_preference")

    def mentions(found: tuple[str, ...]) -> Column:
        return F.exists(F.array(*[F.lit(x) for x in found]), lambda x: liked.contains(x))
    days = F.least(plan_days(), F.lit(MAX_DAYS))
    pace = F.when(mentions(PACKED), STOPS_PACKED).when(mentions(EASY), STOPS_EASY).otherwise(STOPS_USUAL)
    return p.select(
        "plan_id", "plan_city", days.alias("days"), first_named(about, "theme_topics").alias("theme"),
        first_named(liked, "preference_topics").alias("preference"),
        *budget_columns(F.col("budget"), days), (pace * days).alias("target"),
        F.when(days <= 2, TAG_LIMIT_SHORT).otherwise(TAG_LIMIT_LONG).alias("tag_limit")).withColumn(
        "ticket_limit", F.col("ticket_cap_per_day") * F.col("days"))


def in_parts(wishes: DataFrame, places: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both frames with ``part``, dealt to tasks by city and part.

    A city's wishes times its places can be many rows. Its wishes are split into
    parts that meet all its places, so that these rows are made and ranked in one
    task each and are neither shuffled nor spilled.
    """
    def count(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("plan_city").agg(F.count(F.lit(1)).alias(name))
    pairs = F.col("wishes") * F.col("places")
    cities = kept(count(wishes, "wishes").join(count(places, "places"), "plan_city").select(
        "plan_city", pairs.alias("pairs"), F.ceil(pairs / ROWS_A_TASK).alias("parts")))
    total = cities.agg(F.sum("pairs")).first()[0] or 0
    tasks = max(wishes.sparkSession.sparkContext.defaultParallelism, -(-total // ROWS_A_TASK))
    cities = sized_broadcast(cities.drop("pairs"))
    split = wishes.join(cities, "plan_city").withColumn("part", F.pmod(F.xxhash64(*WISH), F.col("parts")))
    every = places.join(cities, "plan_city").withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    return tuple(x.drop("parts").repartition(tasks, "plan_city", "part") for x in (split, every))


def scored_places(spark: SparkSession, root: str, wishes: DataFrame) -> DataFrame:
    """Every wish with the places of its city: quality, fit to both topics, ticket burden.

    The rows of a wish share a task and its ``part``.
    """
    features = kept(place_features(wide_place_table(spark, root)).where(
        has_coordinates("latitude", "longitude") & (F.trim("poi_name") != "")))
    fits = topic_fit_of(features, read_table(spark, root, "theme_words")).groupBy("poi_id").agg(
        F.map_from_entries(F.collect_list(F.struct(F.concat_ws(":", "kind", "topic"), "fit"))).alias("fits"))
    places = kept(features.join(fits, "poi_id", "left").select(
        F.trim("city_name").alias("plan_city"), "poi_id", F.trim("poi_name").alias("poi_name"),
        F.greatest(F.coalesce("price", F.lit(0.0)), F.lit(0.0)).alias("price"), "longitude", "latitude",
        F.coalesce(F.try_element_at("tags", F.lit(1)), F.lit(NO_TAG)).alias("main_tag"),
        "composite_score", "fits"))

    def fit(kind: str) -> Column:
        return F.coalesce(F.try_element_at("fits", F.concat(F.lit(f"{kind}:"), kind)), F.lit(0))
    burden = F.coalesce(*[F.when(F.col("budget_level") == k, v) for k, v in PRICE_BURDEN.items()])
    score = F.col("composite_score") + fit("theme") + fit("preference") - burden * F.col("price")
    wishes, places = in_parts(wishes, places)
    return wishes.join(places, ["plan_city", "part"]).select(
        *WISH, "part", "poi_id", "poi_name", "main_tag", "price", "longitude", "latitude", score.alias("score"))


def short_lists(scored: DataFrame) -> DataFrame:
    """Per wish, the places that any plan could choose, best first, as one array.

    Of places with one name the best stays. Within a tag, a layer holds the
    places cheaper than all better ones; whatever lies below the first
    TAG_LIMIT_LONG layers has that many better places at no higher price, which
    fill the tag's limit or are out of reach whenever it is out of reach itself.
    """
    best_first = [F.desc("score"), F.asc("poi_id")]
    wish = [*WISH, "part"]
    named = Window.partitionBy(*wish, "poi_name").orderBy(*best_first)
    left = scored.withColumn("n", F.row_number().over(named)).where("n = 1").withColumn("layer", F.lit(0))
    for layer in range(1, TAG_LIMIT_LONG + 1):
        better = Window.partitionBy(*wish, "main_tag", "layer").orderBy(*best_first).rowsBetween(
            Window.unboundedPreceding, -1)
        cheapest = F.min("price").over(better)
        left = left.withColumn("layer", F.when(
            (F.col("layer") == 0) & (cheapest.isNull() | (F.col("price") < cheapest)), layer)
            .otherwise(F.col("layer")))
    stop = F.struct((-F.col("score")).alias("minus_score"), "poi_id", "poi_name", "main_tag", "price",
                    "longitude", "latitude")
    return left.where("layer > 0").groupBy(*wish).agg(
        F.sort_array(F.collect_list(stop)).alias("choice")).drop("part")


def chosen_stops(choice: Column) -> Column:
    """Walk through the short list, taking what the plan's limits still allow."""
    def step(taken: Column, place: Column) -> Column:
        same_tag = F.filter(taken["stops"], lambda x: x["main_tag"] == place["main_tag"])
        fits = ((F.size(taken["stops"]) < F.col("target")) & (F.size(same_tag) < F.col("tag_limit"))
                & ((place["price"] == 0) | (taken["spent"] + place["price"] <= F.col("ticket_limit"))))
        return F.when(fits, F.struct(
            (taken["spent"] + place["price"]).alias("spent"),
            F.concat(taken["stops"], F.array(place)).alias("stops"))).otherwise(taken)
    nothing = F.struct(F.lit(0.0).alias("spent"), F.slice(choice, 1, 0).alias("stops"))
    return F.aggregate(choice, nothing, step, lambda taken: taken["stops"])


def nearest_next(stops: Column) -> Column:
    """Stops in visiting order: from the best one always on to the nearest that is left."""
    def step(line: Column, k: Column) -> Column:
        def away(x: Column) -> Column:
            here = F.element_at(line, k)
            return haversine_km(here["latitude"], here["longitude"], x["latitude"], x["longitude"])
        rest = F.transform(F.slice(line, k + 1, F.size(line)),
                           lambda x: F.struct(away(x).alias("km"), x.alias("stop")))
        return F.concat(F.slice(line, F.lit(1), k), F.transform(F.array_sort(rest), lambda x: x["stop"]))
    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.size(stops), F.lit(1))), stops, step)


def route_stops(spark: SparkSession, root: str) -> DataFrame:
    """One row per plan and stop. A plan without a known city has none."""
    settings = kept(plan_settings(spark, root).where("plan_city IS NOT NULL"))
    lists = short_lists(scored_places(spark, root, settings.select(*WISH).distinct()))
    chosen = settings.join(lists, WISH).withColumn("stops", chosen_stops(F.col("choice"))).drop("choice")
    stops = chosen.withColumn("n", F.size("stops")).select(
        "plan_id", "days", "n", F.posexplode(nearest_next(F.col("stops"))).alias("i", "stop"))
    per_day = F.ceil(F.col("n") / F.col("days"))
    return kept(stops.select(
        "plan_id", (F.floor(F.col("i") / per_day) + 1).cast("int").alias("day_no"),
        (F.col("i") % per_day + 1).cast("int").alias("stop_no"), "stop.poi_id", "stop.poi_name",
        "stop.main_tag", "stop.price", (-F.col("stop.minus_score")).alias("score"), "stop.longitude",
        "stop.latitude"))


def way_to_travel(km: Column) -> Column:
    """(mode, cost) of a leg: the cheapest way within ``PATIENCE`` minutes, else the fastest."""
    ways = F.array(*[F.struct(
        F.greatest(wait + km / speed * 60, F.lit(float(PATIENCE))).alias("minutes"),
        F.round(fare + per_km * km, 2).alias("cost"), F.lit(mode).alias("mode"))
        for mode, (speed, wait, fare, per_km) in TRAVEL.items()])
    return F.array_min(ways)


def clock(hours: Column) -> Column:
    """Hours since midnight as HH:MM."""
    minutes = F.round(hours * 60).cast("int")
    return F.format_string("%02d:%02d", F.floor(minutes / 60), minutes % 60)


def route_planning(spark: SparkSession, root: str) -> DataFrame:
    """Per plan, its places by day in visiting order, with the leg to each stop.

    The last stop of a day also has the leg back to where the day began.
    """
    stops = route_stops(spark, root)
    day = Window.partitionBy("plan_id", "day_no").orderBy("stop_no")
    whole_day = day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def leg(name: str, lat: Column, lon: Column, there: Column) -> list[Column]:
        km = F.when(there, haversine_km(lat, lon, "latitude", "longitude"))
        way = F.when(km.isNotNull(), way_to_travel(km))
        return [F.round(km, 3).alias(f"{name}_km"), way["mode"].alias(f"{name}_mode"),
                way["cost"].alias(f"{name}_estimate")]
    before = leg("leg", F.col("from_lat"), F.col("from_lon"), F.col("stop_no") > 1)
    back = leg("return", F.col("start_lat"), F.col("start_lon"),
               (F.col("stop_no") == F.col("last_stop")) & (F.col("last_stop") > 1))
    placed = (stops.withColumn("from_lat", F.lag("latitude").over(day))
              .withColumn("from_lon", F.lag("longitude").over(day))
              .withColumn("start_lat", F.first("latitude").over(whole_day))
              .withColumn("start_lon", F.first("longitude").over(whole_day))
              .withColumn("last_stop", F.max("stop_no").over(whole_day)))
    begins = DAY_BEGINS + (DAY_ENDS - DAY_BEGINS) * (F.col("stop_no") - 1) / F.col("last_stop")
    period = F.when(begins < 12, "上午").when(begins < 17, "下午").otherwise("晚上")
    return placed.select(
        "plan_id", "day_no", "stop_no", "poi_id", "poi_name", "main_tag", "price",
        F.round("score", 4).alias("score"), period.alias("period"), clock(begins).alias("start_time"),
        *before, *back)


# Meal slots: type and time.
MEALS = [("早餐", "08:00"), ("午餐", "12:30"), ("晚餐", "18:30")]
HOTEL_TIME = "21:00"


def nested_day_plans(spark: SparkSession, root: str) -> DataFrame:
    """One row per (plan, day): schedule, meals, hotel and transport as nested values."""
    r = route_planning(spark, root)
    settings = plan_settings(spark, root).select(
        "plan_id", "plan_city", "breakfast_estimate", "lunch_estimate", "dinner_estimate",
        "hotel_estimate")
    days = r.groupBy("plan_id", "day_no").agg(
        F.sort_array(F.collect_list(F.struct(
            "stop_no", "start_time", "poi_name", "main_tag", "price"))).alias("schedule"),
        F.sort_array(F.flatten(F.collect_list(F.array_compact(F.array(*[
            F.when(F.col(f"{leg}_mode").isNotNull(), F.struct(
                time.alias("time"), F.col(f"{leg}_mode").alias("mode"),
                F.col(f"{leg}_estimate").alias("estimate")))
            for leg, time in (("leg", F.col("start_time")), ("return", clock(F.lit(DAY_ENDS))))
        ]))))).alias("transport"))
    days = days.join(settings, "plan_id")
    meals = F.array(*[F.struct(F.lit(m).alias("meal_type"), F.lit(t).alias("time"),
                               F.col(f"{e}_estimate").alias("estimate"))
                      for (m, t), e in zip(MEALS, ("breakfast", "lunch", "dinner"))])
    hotel = F.struct(F.concat(F.col("plan_city"), F.lit("酒店")).alias("name"),
                     F.col("hotel_estimate").alias("estimate"))
    return days.select("plan_id", "day_no", "schedule", meals.alias("meals"),
                       hotel.alias("hotel"), "transport")


def plan_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Nested day plans flattened into item rows with slot times."""
    d = nested_day_plans(spark, root)
    sights = d.select("plan_id", "day_no", F.inline("schedule")).select(
        "plan_id", "day_no", F.col("start_time").alias("item_time"),
        F.lit("sight").alias("item_type"), F.col("poi_name").alias("title"),
        F.col("price").alias("estimate"))
    meals = d.select("plan_id", "day_no", F.inline("meals")).select(
        "plan_id", "day_no", F.col("time").alias("item_time"), F.lit("meal").alias("item_type"),
        F.col("meal_type").alias("title"), "estimate")
    hotels = d.select("plan_id", "day_no", F.lit(HOTEL_TIME).alias("item_time"),
                      F.lit("hotel").alias("item_type"), F.col("hotel.name").alias("title"),
                      F.col("hotel.estimate").alias("estimate"))
    legs = d.select("plan_id", "day_no", F.explode("transport").alias("leg")).select(
        "plan_id", "day_no", F.col("leg.time").alias("item_time"),
        F.lit("transport").alias("item_type"), F.col("leg.mode").alias("title"),
        F.col("leg.estimate").alias("estimate"))
    items = sights.unionByName(meals).unionByName(hotels).unionByName(legs)
    order = Window.partitionBy("plan_id").orderBy("day_no", "item_time", "item_type", "title")
    return items.withColumn("item_no", F.row_number().over(order)).select(
        "plan_id", "item_no", "day_no", "item_time", "item_type", "title", "estimate")


def plan_budget_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Per plan: ticket, meal, transport and hotel totals of its generated days,
    item counts, and each total's share of the plan budget (NULL without one).

    Aggregates the flattened items per plan, so a plan's cost is a sum over
    its own rows only.
    """
    items = plan_flatten(spark, root)
    kinds = {"sight": "ticket", "meal": "meal", "transport": "transport", "hotel": "hotel"}
    sums = items.groupBy("plan_id").agg(
        *[F.round(F.sum(F.when(F.col("item_type") == k, F.coalesce("estimate", F.lit(0.0)))), 2)
          .alias(f"{v}_total") for k, v in kinds.items()],
        *[F.count_if(F.col("item_type") == k).alias(f"{v}_items") for k, v in kinds.items()],
        F.countDistinct("day_no").alias("days"))
    budget = read_table(spark, root, "travel_plans").select("plan_id", "budget")
    total = sum((F.coalesce(F.col(f"{v}_total"), F.lit(0.0)) for v in kinds.values()), F.lit(0.0))
    out = sums.join(budget, "plan_id", "left").withColumn("estimated_total", F.round(total, 2))
    share = [F.when(F.col("budget") > 0, F.round(F.col(f"{v}_total") / F.col("budget") * 100, 1))
             .alias(f"{v}_pct") for v in kinds.values()]
    return out.select("plan_id", "days", *[f"{v}_total" for v in kinds.values()],
                      *[f"{v}_items" for v in kinds.values()], "estimated_total", "budget", *share)


# Area names too general to describe where a day is spent.
GENERIC_AREAS = ("中国", "华东地区", "景区")
DEFAULT_AREA = "核心景区"   # "core scenic area"


def plan_day_areas(spark: SparkSession, root: str) -> DataFrame:
    """Per plan and day, the area most of its stops are in (ties: the shorter name).

    A stop's area is its region, else its district, else its city — skipping
    generic names and the plan's own city.
    """
    stops = route_stops(spark, root)
    settings = plan_settings(spark, root).select("plan_id", "plan_city")
    places = wide_place_table(spark, root).select("poi_id", "region_name", "district_name",
                                                  "city_name")
    j = stops.select("plan_id", "day_no", "poi_id").join(places, "poi_id").join(settings, "plan_id")

    def usable(c: str) -> Column:
        v = F.trim(F.coalesce(F.col(c), F.lit("")))
        return F.when((v != "") & ~v.isin(*GENERIC_AREAS)
                      & (v != F.coalesce(F.col("plan_city"), F.lit(""))), v)
    area = F.coalesce(usable("region_name"), usable("district_name"), usable("city_name"),
                      F.coalesce(F.col("plan_city"), F.lit(DEFAULT_AREA)))
    counts = j.groupBy("plan_id", "day_no", area.alias("area")).agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("plan_id", "day_no").agg(F.min_by(
        F.struct("area", "n"), F.struct(-F.col("n"), F.length("area"), F.col("area"))).alias("b"))
    return best.select("plan_id", "day_no", F.col("b.area").alias("area"),
                       F.col("b.n").alias("stops_in_area"))
