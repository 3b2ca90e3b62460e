"""Comparison helpers for the tests."""

from __future__ import annotations

import collections
import datetime as dt
import math


def norm_value(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    return v


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(norm_value(x) for x in r) for r in rows)


def assert_same_bag(spark_df, duck_con, sql: str) -> None:
    got = bag(spark_df.collect())
    want = bag(duck_con.execute(sql).fetchall())
    cols = [d[0] for d in duck_con.description]
    assert list(spark_df.columns) == cols
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
