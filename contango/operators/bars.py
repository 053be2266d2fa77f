"""Stored bars to contract bars: latest load per contract, typed and normalised."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contango import schemas
from contango.functions.codes import code_parts, names_delivery


def current_bars(daily_bars: DataFrame) -> DataFrame:
    """Each contract's current history: the rows of its latest load, repeats removed.

    A later load replaces a contract's history as a whole, so dates present only
    in earlier loads disappear. The latest load time per code is a small
    aggregate, one row per contract, and each task of the join holds only its part of it.
    The stored bars are shuffled once, by contract, and repeats are neighbours
    after a sort, which spills; no task keeps a table of its bars in memory.
    """
    latest = daily_bars.groupBy(F.col("code").alias("_code")).agg(F.max("loaded_at").alias("_latest")).hint("shuffle_hash")
    # Not written as an equality, which would be one more column to shuffle by.
    kept = daily_bars.join(latest, (F.col("code") == F.col("_code")) & (F.col("loaded_at") >= F.col("_latest")), "left_semi")
    before = F.lag(F.struct("trade_date")).over(Window.partitionBy("code").orderBy("trade_date"))
    first = kept.withColumn("_before", before).where(~F.struct("trade_date").eqNullSafe(F.col("_before")))
    return first.select(*schemas.DAILY_BARS.fieldNames())


def _clean(c: str):
    return F.nanvl(F.col(c), F.lit(None).cast("double"))


def normalize_bars(raw: DataFrame) -> DataFrame:
    """Typed contract bars: symbol, month and year from the code, NaN as NULL, one close.

    close is `last`, or `settle` when `last` is missing (zero is a price, not a
    gap). `change` is dropped. Rows whose code names no delivery month are left
    out.
    """
    parsed = code_parts("code")
    return raw.where(names_delivery("code")).select(
        parsed["symbol"].alias("symbol"),
        "code",
        parsed["month_code"].alias("month_code"),
        parsed["year"].alias("year"),
        "trade_date",
        _clean("open").alias("open"),
        _clean("high").alias("high"),
        _clean("low").alias("low"),
        F.coalesce(_clean("last"), _clean("settle")).alias("close"),
        _clean("volume").alias("volume"),
        _clean("open_interest").alias("open_interest"),
    )


def contract_history(bars: DataFrame, code: str) -> DataFrame:
    """One contract's normalised bars; the filter reaches the scan."""
    return bars.where(F.col("code") == F.lit(code)).select(
        "code", "trade_date", "open", "high", "low", "close", "volume", "open_interest"
    )


def contract_lifetimes(bars: DataFrame) -> DataFrame:
    """Per contract: first and last bar date, bar count, and days with open interest and with a close."""
    return bars.groupBy("code", "symbol").agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count(F.lit(1)).alias("bars"),
        F.count("open_interest").alias("bars_with_oi"),
        F.count("close").alias("bars_with_close"),
    ).select("code", "symbol", "first_date", "last_date", "bars", "bars_with_oi", "bars_with_close")


def store_loads(daily_bars: DataFrame) -> DataFrame:
    """Load history of each stored contract, to audit the store before a refresh.

    Per code: number of loads, latest load time, rows of the latest load
    (`current_rows`, equal to its `current_bars` rows), dates held only by
    earlier loads (`dropped_dates`, which the current history loses) and
    rows written more than once within a load (`repeated_rows`). The rows of
    a contract's day are sorted by load, which tells repeats and the last load
    that has the day; everything after that has one row per load.
    """
    by_load = Window.partitionBy("code", "trade_date").orderBy("loaded_at")
    repeat = F.lag(F.lit(True)).over(by_load).isNotNull() & F.col("loaded_at").eqNullSafe(F.lag("loaded_at").over(by_load))
    rows = daily_bars.where("code is not null").select(
        "code", "loaded_at", repeat.alias("_repeat"), F.lead(F.lit(True)).over(by_load).isNull().alias("_last"))
    per_load = rows.groupBy("code", "loaded_at").agg(
        F.count_if("_last").alias("_dates"), F.count_if("_repeat").alias("_repeats"))
    of_loads = F.coalesce(F.sum(F.when(F.col("loaded_at").isNotNull(), F.col("_dates"))), F.lit(0))
    current = F.coalesce(F.max_by("_dates", "loaded_at"), F.lit(0))
    return per_load.groupBy("code").agg(
        F.count("loaded_at").alias("loads"), F.max("loaded_at").alias("latest_load"), current.alias("current_rows"),
        (of_loads - current).alias("dropped_dates"), F.sum("_repeats").alias("repeated_rows"))
