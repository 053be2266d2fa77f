"""Round trips of the store and report tables, and idempotent refreshes."""

import datetime as dt
import math
import os

from contango import schemas
from contango.operators.bars import normalize_bars
from contango.operators.curve import forward_curve

NAN = float("nan")


def key(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


def raw(spark, rows):
    """Raw-layout bars (code, day, settle, open_interest); other measures are made-up filler."""
    data = [(c, dt.date(2026, 1, d), 1.0, 2.0, 0.5, None, None, s, 3.0, oi) for c, d, s, oi in rows]
    return spark.createDataFrame(data, schemas.RAW_BARS)


def test_forward_curve(spark):
    bars = normalize_bars(raw(spark, [("AAZ2026", 2, 4.0, 1.0), ("AAH2027", 2, 6.0, 1.0), ("AAF2027", 2, None, 1.0),
                                      ("AAH2027", 3, 7.0, 1.0), ("BBH2027", 3, 7.0, 1.0)]))
    rows = forward_curve(bars, spark.createDataFrame([("AA",)], "symbol string")).collect()
    assert sorted((r.trade_date.day, r.position, r.code, r.months_out, r.spread) for r in rows) == [
        (2, 0, "AAZ2026", 0, 0.0), (2, 1, "AAH2027", 3, 2.0), (3, 0, "AAH2027", 0, 0.0)]
