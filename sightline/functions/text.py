"""Display values as column expressions: price texts, price parsing, map coordinates."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from sightline.functions.clean import col_

FREE_TEXT = "免费"   # "free"


def price_text(price: str | Column, rounded=F.round) -> Column:
    """'免费' for a missing or non-positive price, else '¥' and the whole price, rounded by ``rounded``."""
    p = F.coalesce(col_(price), F.lit(0.0))
    return F.when(p <= 0, FREE_TEXT).otherwise(
        F.concat(F.lit("¥"), rounded(p, 0).cast("long").cast("string")))


def price_band_text(centre: str | Column, spread: float, min_low: float = 0.0,
                    suffix: str = "") -> Column:
    """'¥low-high' around a centre value: low = max(min_low, c·(1-spread)), high = c·(1+spread)."""
    c = col_(centre)
    low = F.greatest(F.lit(min_low), c * (1 - spread))
    high = F.greatest(low + 1, c * (1 + spread))
    return F.concat(F.lit("¥"), F.round(low, 0).cast("long").cast("string"), F.lit("-"),
                    F.round(high, 0).cast("long").cast("string"), F.lit(suffix))


def parse_price_range(text: str | Column) -> Column:
    """Struct (low, mid, high) of the numbers in a text like '¥80-120/晚'; NULLs when none."""
    nums = F.transform(F.regexp_extract_all(col_(text), F.lit(r"(\d+(?:\.\d+)?)"), 1),
                       lambda x: x.cast("double"))
    low, high = F.array_min(nums), F.array_max(nums)
    return F.struct(low.alias("low"), ((low + high) / 2).alias("mid"), high.alias("high"))


def gcj02_to_bd09(lng: str | Column, lat: str | Column) -> Column:
    """Struct (lng, lat) shifted from the GCJ-02 to the BD-09 map datum."""
    x, y = col_(lng), col_(lat)
    k = math.pi * 3000.0 / 180.0
    z = F.sqrt(x * x + y * y) + 0.00002 * F.sin(y * k)
    theta = F.atan2(y, x) + 0.000003 * F.cos(x * k)
    return F.struct((z * F.cos(theta) + 0.0065).alias("lng"), (z * F.sin(theta) + 0.006).alias("lat"))
