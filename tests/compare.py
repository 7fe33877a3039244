"""Order-free comparison of job output with expected rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

UTC = dt.timezone.utc


def _norm(v):
    if isinstance(v, dt.datetime):
        aware = v if v.tzinfo else v.replace(tzinfo=UTC)
        return round(aware.timestamp() * 1_000_000)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(sorted((_norm(x) for x in v), key=repr))
    return v


def normalise(rows) -> Counter:
    out = Counter()
    for r in rows:
        values = tuple(r) if not isinstance(r, tuple) else r
        out[tuple(_norm(v) for v in values)] += 1
    return out


def assert_same_rows(actual, expected) -> None:
    a, e = normalise(actual), normalise(expected)
    if a != e:
        missing = list((e - a).items())[:5]
        extra = list((a - e).items())[:5]
        raise AssertionError(
            f"{sum(a.values())} rows vs {sum(e.values())} expected; "
            f"missing {missing}; unexpected {extra}"
        )
