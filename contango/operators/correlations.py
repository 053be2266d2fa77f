"""Pearson correlation of each two of many daily series, computed for blocks of series at a time."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contango.session import cut_lineage

# The functions that run in tasks travel with their code, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Most series of a block; two blocks and what is computed from them take a few hundred MB at 17,000 days.
BLOCK = 256
# With fewer series than fill this many blocks, the blocks get smaller, so that several tasks share the work.
LEAST_BLOCKS = 8
# Below this share of a series' squares, its variance over common days is computed again from the values themselves.
SMALL = 1e-4

PAIRS = "symbol string, other_symbol string, days bigint, r double"


def _matrices(table, days):
    """The series of an Arrow table as rows over `days`: the values, 0 where there is none, and which are there."""
    import numpy as np

    values, there = np.zeros((table.num_rows, len(days))), np.zeros((table.num_rows, len(days)))
    for i, (at, x) in enumerate(zip(table["days"], table["xs"])):
        at = np.searchsorted(days, at.values.to_numpy())
        values[i, at], there[i, at] = x.values.to_numpy(), 1.0
    return values, there


def _exact(x, y) -> float | None:
    """The correlation of two short or nearly level series; None if either has one value only."""
    import numpy as np

    if x.min() == x.max() or y.min() == y.max():
        return None
    x, y = x - x.mean(), y - y.mean()
    return float((x * y).sum() / np.sqrt((x * x).sum() * (y * y).sum()))


def _correlate(key, table):
    """All pairs between two blocks; sums over the common days of every pair are products of matrices."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    sides = [table.filter(pc.equal(table["block"], k)) for k in key]
    days = np.unique(table["days"].combine_chunks().flatten().to_numpy())
    (x, a), (y, b) = (_matrices(t, days) for t in sides)
    names, others = (np.array(t["symbol"].to_pylist(), dtype=object) for t in sides)
    # A correlation stays the same when a series is shifted, and sums of small values are more precise.
    u, v = (m - there * (m.sum(1) / there.sum(1))[:, None] for m, there in ((x, a), (y, b)))
    with np.errstate(all="ignore"):
        n, su, sv, uu, vv = a @ b.T, u @ b.T, a @ v.T, (u * u) @ b.T, a @ (v * v).T
        var_u, var_v = uu - su * su / n, vv - sv * sv / n
        r = (u @ v.T - su * sv / n) / np.sqrt(var_u * var_v)
        sure = (var_u > SMALL * uu) & (var_v > SMALL * vv) & np.isfinite(r)
    wanted = n > 0
    if key[0] == key[1]:
        wanted &= names[:, None] < others[None, :]
    r = np.where(sure & (n > 1), r, np.nan).astype(object)
    for i, j in zip(*np.nonzero(wanted & ~sure & (n > 1))):
        both = (a[i] * b[j]) > 0
        r[i, j] = _exact(x[i, both], y[j, both])
    r[n <= 1] = None
    i, j = np.nonzero(wanted)
    first, second = names[i], others[j]
    swap = first > second
    return pa.table({
        "symbol": pa.array(np.where(swap, second, first), pa.string()),
        "other_symbol": pa.array(np.where(swap, first, second), pa.string()),
        "days": pa.array(n[i, j].astype("int64")), "r": pa.array(r[i, j], pa.float64(), from_pandas=False)})


def pairwise_correlations(rows: DataFrame) -> DataFrame:
    """`(symbol, other_symbol, days, r)` of each two symbols of `(symbol, trade_date, x)` with a common date.

    `r` is null if either side has only one value on the common days. A series
    is one row with an array of its days. It is sent once to each
    pair of blocks that its own takes part in, so no row is made per pair and day.
    """
    at = F.array_sort(F.collect_list(F.struct(F.unix_date("trade_date").alias("day"), "x")))
    series = cut_lineage(rows.where("trade_date is not null").groupBy("symbol").agg(at.alias("s")).select(
        "symbol", F.col("s.day").alias("days"), F.col("s.x").alias("xs")))
    count = series.count()
    blocks = max(-(-count // BLOCK), min(count, LEAST_BLOCKS), 1)
    dealt = series.withColumn("block", F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")).withColumn(
        "with", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    pair = dealt.withColumns({"first": F.least("block", "with"), "second": F.greatest("block", "with")})
    return pair.groupBy("first", "second").applyInArrow(
        lambda key, table: _correlate([k.as_py() for k in key], table), PAIRS)
