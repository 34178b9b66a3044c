"""Compare two result sets as multisets of rows, with a float tolerance."""

from __future__ import annotations

import datetime as _dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, _dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0)
                 if not isinstance(v, float) else (False, "float", round(v, 6))
                 for v in row)


def _close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def diff_rows(got: list, want: list, limit: int = 5) -> list[str]:
    """Differences between two row lists (order ignored); empty when equal."""
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    out = []
    if len(g) != len(w):
        out.append(f"row count {len(g)} != {len(w)}")
    for a, b in zip(g, w):
        if not _close(a, b):
            out.append(f"got {a}\nwant {b}")
            if len(out) >= limit:
                break
    return out
