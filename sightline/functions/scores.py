"""Scoring formulas as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sightline.functions.clean import col_

EARTH_RADIUS_KM = 6371.0


def rank_score(heat="heat_score", score="comment_score", comments="comment_count",
               price="price") -> Column:
    """heat*0.4 + score*10*0.3 + ln(comments+1)*0.2, +0.1 for a zero price.

    NULL when heat, score or comments is NULL; a NULL price adds nothing.
    """
    free_bonus = F.when(col_(price) == 0, 0.1).otherwise(0.0)
    return (col_(heat) * 0.4 + col_(score) * 10 * 0.3
            + F.ln(col_(comments) + 1) * 0.2 + free_bonus)


def value_score(heat="heat_score", score="comment_score", comments="comment_count",
                price="price") -> Column:
    """Value for money: rewards score, heat and reviews, penalises price.

    A NULL comment count or price makes its capped term count as the cap (1).
    """
    reviews = F.least(F.coalesce(col_(comments) / 10000.0, F.lit(1.0)), F.lit(1.0))
    cost = F.least(F.coalesce(col_(price) / 500.0, F.lit(1.0)), F.lit(1.0))
    return col_(score) * 0.45 + col_(heat) * 0.35 + reviews * 2 - cost * 2


def has_coordinates(lat: str | Column, lon: str | Column) -> Column:
    return (col_(lat).isNotNull() & col_(lon).isNotNull()
            & (col_(lat) != 0) & (col_(lon) != 0))


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km; 0 when any coordinate is NULL or 0."""
    p1, p2 = F.radians(col_(lat1)), F.radians(col_(lat2))
    dphi = p2 - p1
    dlmb = F.radians(col_(lon2)) - F.radians(col_(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    d = 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(a), F.lit(1.0)))
    ok = has_coordinates(lat1, lon1) & has_coordinates(lat2, lon2)
    return F.when(ok, d).otherwise(F.lit(0.0))


def clamp01(c: Column) -> Column:
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), c))


def quality_score(heat="heat_score", score="comment_score", comments="comment_count") -> Column:
    """Place quality in [0, 1] from score, heat and review volume (NULL as 0)."""
    s = F.coalesce(col_(score), F.lit(0.0))
    h = F.coalesce(col_(heat), F.lit(0.0))
    c = F.greatest(F.coalesce(col_(comments), F.lit(0)).cast("double"), F.lit(0.0))
    return clamp01(s / 5 * 0.42 + h / 10 * 0.33 + F.least(F.log1p(c) / 10, F.lit(0.25)))


def composite_score(heat="heat_score", score="comment_score", comments="comment_count",
                    price="price") -> Column:
    """Listing composite: heat, score, capped comments and a price bonus (NULL as 0)."""
    s = F.coalesce(col_(score), F.lit(0.0))
    h = F.coalesce(col_(heat), F.lit(0.0))
    c = F.coalesce(col_(comments), F.lit(0)).cast("double")
    p = F.coalesce(col_(price), F.lit(0.0))
    price_bonus = F.when(p <= 0, 3.0).otherwise(F.greatest(F.lit(0.0), 2 - p / 180))
    return F.round(h * 0.45 + s * 8 + F.least(c, F.lit(50000.0)) / 5000 + price_bonus, 4)
