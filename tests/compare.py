"""Order-insensitive comparison of query results with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math

REL_TOL = 1e-9
ABS_TOL = 1e-6


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if v is None:
        return ("null",)
    return ("v", v)


def _key(row):
    # Round floats for bucketing; exact closeness is checked after pairing.
    out = []
    for v in row:
        if v[0] == "num":
            out.append(("num", round(v[1], 4)))
        else:
            out.append(v)
    return tuple(out)


def _close(a, b) -> bool:
    if a[0] == "num" and b[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=REL_TOL, abs_tol=ABS_TOL)
    return a == b


def same_rows(left: list[tuple], right: list[tuple]) -> tuple[bool, str]:
    """True when both lists hold the same rows (as multisets), floats within tolerance."""
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    ln = sorted((tuple(_norm(v) for v in r) for r in left), key=lambda r: repr(_key(r)))
    rn = sorted((tuple(_norm(v) for v in r) for r in right), key=lambda r: repr(_key(r)))
    for a, b in zip(ln, rn):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return False, f"first difference: {a} vs {b}"
    return True, ""
