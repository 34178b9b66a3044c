"""Nearest neighbours within a group, without emitting every pair of the group.

Points of each group are put on a grid whose cell size adapts to the
group's density (about ``per_cell`` points per cell on average). A source
first looks at the cells within ring R of its own; its k-th nearest
candidate is final once it lies closer than anything outside the searched
square can be. Sources not settled at the largest ring are compared with
their whole group, which is linear in the group size for those few sources.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions.scores import EARTH_RADIUS_KM, haversine_km
from sightline.operators.storage import kept

RINGS = (1, 3, 9)
# Safety margin on the distance a searched square is known to cover.
COVER_MARGIN = 0.98


def _grid(points: DataFrame, group: str, per_cell: int) -> DataFrame:
    """Per group: origin, cell size and cell counts of its grid.

    The cell size comes from the central 96% of the group's distinct
    coordinates, so a few far-off points do not blow up the cells.
    """
    spots = points.select(group, "lat", "lon").distinct()
    g = spots.groupBy(group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("lat").alias("_lat0"), F.max("lat").alias("_lat1"),
        F.min("lon").alias("_lon0"), F.max("lon").alias("_lon1"),
        F.max(F.abs("lat")).alias("_absmax"),
        F.percentile_approx("lat", [0.02, 0.98], 1000).alias("_qlat"),
        F.percentile_approx("lon", [0.02, 0.98], 1000).alias("_qlon"))
    area = F.greatest((F.col("_qlat")[1] - F.col("_qlat")[0])
                      * (F.col("_qlon")[1] - F.col("_qlon")[0]), F.lit(1e-8))
    cs = F.greatest(F.sqrt(area * per_cell / F.col("_n")), F.lit(1e-4))
    g = g.withColumn("_cs", cs)
    return (g.withColumn("_ncx", F.floor((F.col("_lon1") - F.col("_lon0")) / F.col("_cs")) + 1)
            .withColumn("_ncy", F.floor((F.col("_lat1") - F.col("_lat0")) / F.col("_cs")) + 1))


def _covered_km(lat: Column, lon: Column, cx: Column, cy: Column, r: int) -> Column:
    """Lower bound of the distance from a point to anything outside its searched square."""
    cs, lat0, lon0 = F.col("_cs"), F.col("_lat0"), F.col("_lon0")
    dlat = F.least(lat - (lat0 + (cy - r) * cs), (lat0 + (cy + r + 1) * cs) - lat)
    dlon = F.least(lon - (lon0 + (cx - r) * cs), (lon0 + (cx + r + 1) * cs) - lon)
    km_per_deg = EARTH_RADIUS_KM * math.pi / 180
    shrink = F.cos(F.radians(F.least(F.col("_absmax") + cs * (r + 1), F.lit(89.9))))
    return COVER_MARGIN * km_per_deg * F.least(dlat, dlon * shrink)


def nearest_in_group(points: DataFrame, group: str, key: str, k: int,
                     per_cell: int | None = None) -> DataFrame:
    """(source, rank, target, distance_km): the k nearest other points of each group.

    ``points`` has columns ``group``, ``key``, ``lat``, ``lon`` with valid
    coordinates. Order: distance ascending, then target key ascending.
    A source settled at ring r has at least k candidates within a distance
    that nothing outside its searched square can beat.
    """
    # About k points per cell: the 3x3 block around a source then usually
    # holds its k nearest with room to prove it.
    grid = _grid(points, group, per_cell or max(8, k))
    pts = points.join(grid, group).withColumn(
        "_cx", F.floor((F.col("lon") - F.col("_lon0")) / F.col("_cs")).cast("int")).withColumn(
        "_cy", F.floor((F.col("lat") - F.col("_lat0")) / F.col("_cs")).cast("int")).transform(kept)
    # Points at the same coordinates tie on distance to everyone, so only
    # the k+1 smallest keys of each coordinate can ever be chosen (k after
    # dropping the source itself): many places sharing one spot stay cheap.
    spot_rank = Window.partitionBy(group, "lat", "lon").orderBy(F.asc(key))
    targets = (pts.withColumn("_spot", F.row_number().over(spot_rank))
               .where(F.col("_spot") <= k + 1)
               .select(group, F.col(key).alias("t_key"), F.col("lat").alias("t_lat"),
                       F.col("lon").alias("t_lon"), F.col("_cx").alias("t_cx"),
                       F.col("_cy").alias("t_cy"))).transform(kept)
    # Distances are compared at 1e-9 km so that points at the same true
    # distance (symmetric positions) tie and fall to the target key.
    rank_w = Window.partitionBy("s_key").orderBy(F.round("distance_km", 9).asc(), F.asc("t_key"))
    pending = pts.select(group, F.col(key).alias("s_key"), F.col("lat").alias("s_lat"),
                         F.col("lon").alias("s_lon"), "_cx", "_cy", "_cs", "_lat0", "_lon0",
                         "_absmax", "_ncx", "_ncy")
    done = []
    for r in RINGS:
        offsets = F.explode(F.sequence(F.lit(-r), F.lit(r)))
        probe = (pending.withColumn("_dx", offsets).withColumn("_dy", offsets)
                 .withColumn("t_cx", F.col("_cx") + F.col("_dx"))
                 .withColumn("t_cy", F.col("_cy") + F.col("_dy")))
        cand = (probe.join(targets, [group, "t_cx", "t_cy"])
                .where(F.col("t_key") != F.col("s_key"))
                .withColumn("distance_km", haversine_km("s_lat", "s_lon", "t_lat", "t_lon")))
        # At most k rows per source; kept so the final union does not redo the ring.
        top = (cand.withColumn("rank", F.row_number().over(rank_w))
               .where(F.col("rank") <= k)).transform(kept)
        kth = top.groupBy("s_key").agg(F.count(F.lit(1)).alias("_got"),
                                       F.max("distance_km").alias("_kth"))
        status = pending.join(kth, "s_key", "left").withColumn(
            "_settled",
            ((F.col("_cx") - r <= 0) & (F.col("_cx") + r >= F.col("_ncx") - 1)
             & (F.col("_cy") - r <= 0) & (F.col("_cy") + r >= F.col("_ncy") - 1))
            | ((F.coalesce("_got", F.lit(0)) >= k)
               & (F.col("_kth") <= _covered_km(F.col("s_lat"), F.col("s_lon"),
                                                F.col("_cx"), F.col("_cy"), r))))
        settled = status.where("_settled").select("s_key")
        done.append(top.join(settled, "s_key", "left_semi")
                    .select("s_key", "rank", "t_key", "distance_km"))
        pending = kept(status.where(~F.col("_settled")).select(*pending.columns))
        if pending.limit(1).count() == 0:
            break
    else:
        cand = (pending.join(targets, group).where(F.col("t_key") != F.col("s_key"))
                .withColumn("distance_km", haversine_km("s_lat", "s_lon", "t_lat", "t_lon")))
        done.append(cand.withColumn("rank", F.row_number().over(rank_w))
                    .where(F.col("rank") <= k).select("s_key", "rank", "t_key", "distance_km"))
    out = done[0]
    for d in done[1:]:
        out = out.unionByName(d)
    return out
