"""Column functions that clean raw text and derive labels.

All of them return plain ``Column`` expressions, so they stay inside
whole-stage code generation and can be pushed through by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators a raw tag cell may use to hold several tags in one string:
# pipe, full-width comma, comma, slash, enumeration comma, full-width
# semicolon, semicolon.
TAG_SEPARATORS = r"[|，,/、；;]"
# Characters of a Python list literal such as "['a', 'b']" that are removed
# before splitting.
LIST_LITERAL_CHARS = r"[\[\]'\"]"

# Tags that mark a place as suited to children.
KID_TAGS = ("亲子同乐", "遛娃宝藏地")
# Substring that marks a night visit.
NIGHT_MARK = "夜"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_number(c: str | Column) -> Column:
    """Trimmed text read as a double; NULL when it is not a number."""
    return F.trim(col_(c)).try_cast("double")


def split_tag_cell(c: str | Column) -> Column:
    """One raw tag cell -> array of trimmed, non-empty tags."""
    stripped = F.regexp_replace(col_(c), LIST_LITERAL_CHARS, "")
    parts = F.split(stripped, TAG_SEPARATORS)
    return F.filter(F.transform(parts, lambda x: F.trim(x)), lambda x: x != "")


def tag_array(tag_list: str | Column) -> Column:
    """'|'-joined tag list -> array of its entries ('' -> empty array)."""
    return F.filter(F.split(F.coalesce(col_(tag_list), F.lit("")), r"\|"), lambda x: x != "")


def price_level(price: str | Column) -> Column:
    """Price bucket of the wide table; a NULL price falls in the top bucket."""
    p = col_(price)
    return (F.when(p <= 0, "0元免费").when(p < 100, "0-100元")
            .when(p < 250, "100-250元").otherwise("250元以上"))


def any_tag_contains(tags: str | Column, *needles: str) -> Column:
    """1 when any tag of the array contains any of the needles, else 0."""
    hit = F.exists(col_(tags), lambda t: _or(*[t.contains(n) for n in needles]))
    return F.when(hit, 1).otherwise(0).cast("int")


def _or(*cs: Column) -> Column:
    out = cs[0]
    for c in cs[1:]:
        out = out | c
    return out


def distance_class(raw: str | Column) -> Column:
    """Raw distance label -> one of four classes."""
    t = F.trim(col_(raw))
    return (F.when(t.isin("0-5km", "步行可达"), "市中心")
            .when(t.isin("5-10km", "10-20km", "城区周边"), "近郊")
            .when(t.isin("20-50km", "50km+", "50km以上", "城市外延", "跨城目的地"), "远郊")
            .otherwise("未知距离"))


def half_up(c: str | Column, digits: int) -> Column:
    """Round half away from zero, as a double.

    The value passes through DECIMAL(38,10) first, so binary noise such as
    4.0249999999999995 (the double mean of 4.1, 4.0, 3.9, 4.1) rounds as
    the decimal 4.025 it stands for.
    """
    return F.round(col_(c).cast("decimal(38,10)"), digits).cast("double")


def half_even(c: str | Column, digits: int) -> Column:
    """Round half to even, as a double, after the same DECIMAL(38,10) step as ``half_up``."""
    return F.bround(col_(c).cast("decimal(38,10)"), digits).cast("double")
