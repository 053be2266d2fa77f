"""Catalog queries: search, selection of contracts to load, and the contract chain."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contango.functions.codes import contract_code, root_of

# Days back from the as-of date that make a contract active for an update load.
LOOKBACK_DAYS = 91
# The "no lower bound" date of a full load.
NO_LOWER_BOUND = dt.date(1900, 1, 1)


def _date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def contracts_with_prefix(catalog: DataFrame, prefix: str) -> DataFrame:
    """Catalog codes starting with a bare prefix, exact case and no length test."""
    return catalog.where(F.col("code").startswith(prefix)).select("code", "to_date")


def active_contracts(catalog: DataFrame, as_of, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Codes with data on or after `as_of - lookback_days`; a NULL `to_date` is never active."""
    return catalog.where(F.col("to_date") >= F.date_sub(_date(as_of), lookback_days)).select("code", "to_date")


def tracked_contracts(catalog: DataFrame, instruments: DataFrame) -> DataFrame:
    """Catalog rows of tracked symbols: code = symbol + any month letter + four characters.

    "Starts with the symbol and is five characters longer" is the equi-join
    `root_of(code) = symbol`, so no prefix scan or nested loop is needed; at
    most one symbol can match. The instrument list is a small dimension, which
    Spark broadcasts under its size threshold.
    """
    cat = catalog.select("code", "to_date").withColumn("symbol", root_of("code"))
    return cat.join(instruments.select("symbol"), "symbol").select("symbol", "code", "to_date")


def select_contracts(catalog: DataFrame, instruments: DataFrame, update: bool = False, as_of=None,
                     lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Contracts a load must fetch: every tracked code, or on update only recently active ones.

    Rows without a last data date are left out in both modes (see
    `catalog_quarantine`).
    """
    sel = tracked_contracts(catalog, instruments).where(F.col("to_date").isNotNull())
    if update:
        if as_of is None:
            raise ValueError("an update selection needs as_of")
        sel = sel.where(F.col("to_date") >= F.date_sub(_date(as_of), lookback_days))
    return sel.select(F.lit("update" if update else "full").alias("mode"), "symbol", "code", "to_date")


def select_contracts_both(catalog: DataFrame, instruments: DataFrame, as_of,
                          lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Full and update selections in one table keyed by (mode, code)."""
    tracked = tracked_contracts(catalog, instruments).where(F.col("to_date").isNotNull())
    cutoff = F.date_sub(_date(as_of), lookback_days)
    modes = F.when(F.col("to_date") >= cutoff, F.array(F.lit("full"), F.lit("update"))).otherwise(F.array(F.lit("full")))
    return tracked.select(F.explode(modes).alias("mode"), "symbol", "code", "to_date")


def count_contracts(selected: DataFrame) -> DataFrame:
    """Number of selected codes per mode, 0 for a mode with none."""
    counts = selected.groupBy("mode").agg(F.count(F.lit(1)).alias("contracts"))
    spark = selected.sparkSession
    modes = spark.createDataFrame([("full",), ("update",)], "mode string")
    return modes.join(counts, "mode", "left").select(
        "mode", F.coalesce("contracts", F.lit(0)).cast("bigint").alias("contracts")
    )


def catalog_quarantine(catalog: DataFrame, instruments: DataFrame) -> DataFrame:
    """Tracked catalog rows without a last data date, which a load cannot place."""
    return tracked_contracts(catalog, instruments).where(F.col("to_date").isNull()).select("code", "symbol")


def first_n_rows(df: DataFrame, order_by: str = "code", n: int = 5, columns=("code", "name", "to_date")) -> DataFrame:
    """The first `n` rows by `order_by` (a top-k, planned as TakeOrderedAndProject)."""
    return df.orderBy(order_by).limit(n).select(*columns)


def chain_spec(instruments: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per instrument: name, priced cycle, first year, and the last year the catalog lists the cycle's final month.

    A catalog code `symbol + final letter + YYYY` is matched by the equi-join
    `left(code, length - 4) = symbol + final letter`. Instruments without such a
    code have no row.
    """
    years = catalog.select(
        F.substring(F.col("code"), F.lit(1), F.length("code") - 4).alias("_prefix"),
        F.when(F.col("code").rlike("[0-9]{4}\\z"), F.substring("code", -4, 4).cast("int")).alias("_year"),
    ).where(F.col("_year").isNotNull())
    years = years.groupBy("_prefix").agg(F.max("_year").alias("last_year"))
    inst = instruments.select(
        "symbol", "name", "priced_cycle", F.col("start_year").alias("first_year"),
        F.concat(F.col("symbol"), F.substring("priced_cycle", -1, 1)).alias("_prefix"),
    )
    return inst.join(years, "_prefix").select("symbol", "name", "priced_cycle", "first_year", "last_year")


def contract_chain(spec: DataFrame) -> DataFrame:
    """Every priced-cycle month of every year first..last, numbered in delivery order.

    seq = (year - first_year) * length(cycle) + position of the letter. A first
    year after the last gives no rows.
    """
    years = F.when(F.col("first_year") <= F.col("last_year"),
                   F.sequence("first_year", "last_year")).otherwise(F.array().cast("array<int>"))
    exploded = (
        spec.select("symbol", "priced_cycle", "first_year", F.explode(years).alias("year"))
        .select("symbol", "priced_cycle", "first_year", "year",
                F.posexplode(F.split("priced_cycle", "")).alias("pos", "month_code"))
    )
    return exploded.select(
        "symbol",
        ((F.col("year") - F.col("first_year")) * F.length("priced_cycle") + F.col("pos")).cast("int").alias("seq"),
        contract_code("symbol", "month_code", "year").alias("code"),
        "month_code",
        F.col("year").cast("int").alias("year"),
    )


def exchange_sessions(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """The trading days of each exchange, numbered: `(market, trade_date, nth)`.

    A day counts if at least half of the exchange's contracts that have begun
    and not ended have a bar on it, so a few stray bars make no session.
    Instruments without an exchange form one market.
    """
    rows = bars.select("symbol", "code", "trade_date").join(_markets(instruments), "symbol")
    life = rows.groupBy("code").agg(F.min("trade_date").alias("first"), F.max("trade_date").alias("last"))
    days = rows.join(life, "code").groupBy("market", "trade_date").agg(
        F.count("*").alias("traded"), F.count_if(F.col("trade_date") == F.col("first")).alias("begun"),
        F.count_if(F.col("trade_date") == F.col("last")).alias("ended"))
    w = Window.partitionBy("market").orderBy("trade_date")
    open_ = F.sum("begun").over(w) - F.sum("ended").over(w) + F.col("ended")
    return days.withColumn("open", open_).where("2 * traded >= open").select(
        "market", "trade_date", F.row_number().over(w).alias("nth"))


def _markets(instruments: DataFrame) -> DataFrame:
    return instruments.select("symbol", F.coalesce(F.concat(F.lit("="), "exchange"), F.lit("")).alias("market"))


def store_gaps(bars: DataFrame, instruments: DataFrame, catalog: DataFrame, as_of) -> DataFrame:
    """Runs of sessions that the vendor has and the store lacks, per contract that a full load fetches.

    `catalog` has the first and last date with data at the vendor; without a
    first one, the first stored bar counts. `in_update` tells whether a load of
    recently active contracts would fetch the contract again.
    """
    # Each contract's days are listed one by one, about as many rows as there are bars.
    selected = select_contracts_both(catalog, instruments, as_of).groupBy("symbol", "code", "to_date").agg(
        F.max(F.col("mode") == "update").alias("in_update"))
    stored = bars.groupBy("code").agg(F.min("trade_date").alias("first"))
    spans = (selected.join(catalog.select("code", "from_date"), "code").join(stored, "code", "left").join(_markets(instruments), "symbol")
             .withColumn("from_date", F.coalesce("from_date", "first")).where("from_date <= to_date"))
    days = spans.select("code", "market", "in_update", F.col("first").isNotNull().alias("stored"),
                        F.explode(F.sequence("from_date", "to_date")).alias("trade_date"))
    missing = days.join(exchange_sessions(bars, instruments), ["market", "trade_date"]).join(
        bars.select("code", "trade_date"), ["code", "trade_date"], "left_anti")
    run = F.col("nth") - F.row_number().over(Window.partitionBy("code").orderBy("nth"))
    return missing.withColumn("run", run).groupBy("code", "run", "stored", "in_update").agg(
        F.min("trade_date").alias("first_missing"), F.max("trade_date").alias("last_missing"),
        F.count("*").alias("sessions")).select("code", "first_missing", "last_missing", "sessions", "stored", "in_update")
