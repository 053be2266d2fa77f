"""Resampling, exponential moving average and bar selection on continuous series.

Every operator takes the series key (`key`, e.g. ["symbol"] or
["symbol", "roll_rule", "backadjusted", "timeframe"]) and works per series.
A series has one row per trading day or period, so its length is bounded by
the calendar (about 17,000 days since 1960), whatever the volume of stored
bars; windows over one series therefore stay small.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contango.schemas import MEASURE_COLUMNS

TIMEFRAMES = ("weekly", "monthly")


def period_end(timeframe: str, date: str | Column = "trade_date") -> Column:
    """Label of the period holding `date`: the week's Sunday (weeks run Monday to Sunday) or the month's last day."""
    d = F.col(date) if isinstance(date, str) else date
    if timeframe == "weekly":
        return F.next_day(F.date_sub(d, 1), "Sun")
    if timeframe == "monthly":
        return F.last_day(d)
    raise ValueError(f"unknown timeframe {timeframe!r}")


def _first_present(c: str) -> Column:
    return F.min_by(c, F.when(F.col(c).isNotNull(), F.col("trade_date")))


def _last_present(c: str) -> Column:
    return F.max_by(c, F.when(F.col(c).isNotNull(), F.col("trade_date")))


def aggregate_periods(series: DataFrame, key: list[str], timeframe: str) -> DataFrame:
    """Bars per period: first open, max high, min low, last close, summed volume, last open interest.

    First and last skip missing values column by column. The aggregation is
    partial before the shuffle.
    """
    return series.groupBy(*key, period_end(timeframe).alias("period_end")).agg(
        _first_present("open").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        _last_present("close").alias("close"),
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"),
        _last_present("open_interest").alias("open_interest"),
    )


def fill_empty_periods(periods: DataFrame, key: list[str], timeframe: str) -> DataFrame:
    """Adds the periods without bars between a series' first and last period.

    Each period row emits itself followed by the empty periods up to the next
    non-empty one (`lead` over the series), in one pass: no calendar table,
    join or union. Empty periods have NULL prices and open interest, volume 0
    and `is_empty` true.
    """
    w = Window.partitionBy(*key).orderBy("period_end")
    nxt = F.lead("period_end").over(w)
    pe = F.col("period_end")
    if timeframe == "weekly":
        start, stop = F.date_add(pe, 7), F.date_sub("_next", 7)
        gap = F.sequence(start, stop, F.expr("INTERVAL 7 DAYS"))
        has_gap = F.col("_next") > F.date_add(pe, 7)
    else:
        start = F.add_months(F.trunc(pe, "month"), 1)
        stop = F.add_months(F.trunc("_next", "month"), -1)
        gap = F.transform(F.sequence(start, stop, F.expr("INTERVAL 1 MONTH")), lambda d: F.last_day(d))
        has_gap = stop >= start
    ends = F.concat(F.array(pe), F.when(F.col("_next").isNotNull() & has_gap, gap)
                    .otherwise(F.array().cast("array<date>")))
    rows = periods.withColumn("_next", nxt).withColumn("_p", F.explode(ends))
    empty = F.col("_p") != pe
    return rows.select(
        *key, F.col("_p").alias("period_end"),
        *[F.when(~empty, F.col(c)).alias(c) for c in ["open", "high", "low", "close"]],
        F.when(empty, F.lit(0.0)).otherwise(F.col("volume")).alias("volume"),
        F.when(~empty, F.col("open_interest")).alias("open_interest"),
        empty.alias("is_empty"),
    )


def period_bars(series: DataFrame, key: list[str], timeframe: str) -> DataFrame:
    """Weekly or monthly bars of each series, empty periods included."""
    return fill_empty_periods(aggregate_periods(series, key, timeframe), key, timeframe).select(
        *key, "period_end", *MEASURE_COLUMNS, "is_empty")


def weekly_bars(series: DataFrame, key: list[str]) -> DataFrame:
    return period_bars(series, key, "weekly")


def monthly_bars(series: DataFrame, key: list[str]) -> DataFrame:
    return period_bars(series, key, "monthly")


def with_positions(df: DataFrame, key: list[str], order: str = "trade_date") -> DataFrame:
    """Adds `_n` (0-based row position by `order`) and `_total` (rows in the series)."""
    w = Window.partitionBy(*key).orderBy(order)
    return df.withColumns({
        "_n": (F.row_number().over(w) - 1).cast("int"),
        "_total": F.count(F.lit(1)).over(Window.partitionBy(*key)).cast("int"),
    })


def ema(df: DataFrame, key: list[str], value: str = "close", span: int = 20, min_periods: int = 20,
        out: str = "ema", order: str = "trade_date") -> DataFrame:
    """Weight-normalised exponential mean of `value` over each whole series.

    With w = 1 - 2 / (span + 1) and rows i <= t whose value is present,
    ema(t) = sum(w^(t-i) * x(i)) / sum(w^(t-i)); NULL until `min_periods`
    values are seen; a row without a value repeats the previous result.

    A running sum of x * w^-n overflows on long series, so rows are cut into
    blocks of B rows. Within a block, running sums of x * w^-j (j the position
    in the block) are exact. What all earlier blocks add up to is carried into
    each block, T(b) = S(b) + w^B * T(b-1), blocks without values included.
    Every step is a built-in expression.
    """
    pos = df if "_n" in df.columns else with_positions(df, key, order)
    x = F.col(value)
    by_order = Window.partitionBy(*key).orderBy("_n")
    seen = F.count(x).over(by_order.rowsBetween(Window.unboundedPreceding, 0))
    w = 1.0 - 2.0 / (span + 1.0)
    if w <= 0.0:
        result = F.last(x, ignorenulls=True).over(by_order.rowsBetween(Window.unboundedPreceding, 0))
        return pos.withColumn(out, F.when(seen >= min_periods, result))
    block = int(math.ceil(40.0 / -math.log(w)))
    wb = w ** block
    blk = F.floor(F.col("_n") / block).cast("int")
    j = F.col("_n") % block
    pos = pos.withColumns({"_blk": blk, "_j": j})
    within = Window.partitionBy(*key, "_blk").orderBy("_n").rowsBetween(Window.unboundedPreceding, 0)
    scale = F.pow(F.lit(w), -F.col("_j"))
    pos = pos.withColumns({
        "_s1": F.sum(F.when(x.isNotNull(), x * scale)).over(within),
        "_s0": F.sum(F.when(x.isNotNull(), scale)).over(within),
    })
    # Rows are ordered by (_blk, _n), the same sort the block window used.
    ordered = Window.partitionBy(*key).orderBy("_blk", "_n")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0.0)
    total = F.struct(F.coalesce("_s1", zero).alias("s1"), F.coalesce("_s0", zero).alias("s0"))
    ended = F.collect_list(F.when(F.col("_j") == block - 1, total)).over(before)
    carried = F.aggregate(ended, F.struct(zero.alias("s1"), zero.alias("s0")), lambda t, s: F.struct(
        (s["s1"] + F.lit(wb) * t["s1"]).alias("s1"), (s["s0"] + F.lit(wb) * t["s0"]).alias("s0")))
    pos = pos.withColumn("_carried", F.when(F.col("_j") == 0, carried))
    pos = pos.withColumn("_carried", F.first("_carried").over(within))
    p1, p0 = F.col("_carried.s1"), F.col("_carried.s0")
    raw = F.when(x.isNotNull(), (F.col("_s1") + F.lit(wb) * p1)
                 / (F.col("_s0") + F.lit(wb) * p0))
    pos = pos.withColumns({"_raw": raw, "_seen": F.count(x).over(ordered.rowsBetween(Window.unboundedPreceding, 0))})
    filled = F.last("_raw", ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    return pos.withColumn(out, F.when(F.col("_seen") >= min_periods, filled)).drop(
        "_blk", "_j", "_s1", "_s0", "_raw", "_seen", "_carried")


def last_n_bars(df: DataFrame, key: list[str], n: int = 80, order: str = "trade_date") -> DataFrame:
    """The latest `n` rows of each series (all rows when fewer); a top-k per series."""
    w = Window.partitionBy(*key).orderBy(F.col(order).desc())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")


def index_bars(df: DataFrame, key: list[str], tick_every: int = 11, order: str = "trade_date") -> DataFrame:
    """Numbers rows of each series from 0 by `order` and marks every `tick_every`-th as an axis tick."""
    w = Window.partitionBy(*key).orderBy(order)
    x = (F.row_number().over(w) - 1).cast("int")
    return df.withColumn("x", x).withColumn("is_tick", (F.col("x") % tick_every) == 0)
