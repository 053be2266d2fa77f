"""Chart-ready report tables: panels, titles, pages, snapshots and roll reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contango.functions.labels import candle_columns, daily_title, timeframe_label, variant_title
from contango.operators import timeseries as ts
from contango.schemas import MEASURE_COLUMNS, ROLL_RULES

PANEL_BARS = 80
TICK_EVERY = 11
EMA_SPAN = 20
EMA_MIN_PERIODS = 20
PANEL_COLUMNS = ["timeframe", "x", "trade_date", *MEASURE_COLUMNS, "ema", "is_up", "body_low", "body_high",
                 "is_tick", "label"]


def timeframe_rows(series: DataFrame, key: list[str]) -> DataFrame:
    """Daily rows (no gap filling) with weekly and monthly bars, empty periods included, in one table."""
    daily = series.select(*key, F.lit("daily").alias("timeframe"), "trade_date", *MEASURE_COLUMNS)
    parts = [daily]
    for tf in ts.TIMEFRAMES:
        bars = ts.period_bars(series, key, tf)
        parts.append(bars.select(*key, F.lit(tf).alias("timeframe"), F.col("period_end").alias("trade_date"),
                                 *MEASURE_COLUMNS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def chart_panels(series: DataFrame, key: list[str], n: int = PANEL_BARS, tick_every: int = TICK_EVERY,
                 span: int = EMA_SPAN, min_periods: int = EMA_MIN_PERIODS) -> DataFrame:
    """Daily, weekly and monthly panels of each series: EMA over the full timeframe, then the last `n` bars.

    The EMA's row positions also select the last `n` rows and number them, so
    the cut and the axis need no further window.
    """
    k = [*key, "timeframe"]
    rows = ts.with_positions(timeframe_rows(series, key), k)
    with_ema = ts.ema(rows, k, span=span, min_periods=min_periods)
    first_kept = F.greatest(F.col("_total") - n, F.lit(0))
    kept = with_ema.where(F.col("_n") >= first_kept).withColumn("x", (F.col("_n") - first_kept).cast("int"))
    return kept.withColumns({
        **candle_columns(),
        "is_tick": (F.col("x") % tick_every) == 0,
        "label": timeframe_label("timeframe", "trade_date"),
    }).select(*key, *PANEL_COLUMNS)


def series_as_of(series: DataFrame, key: list[str]) -> DataFrame:
    """Date of the last bar of each series."""
    return series.groupBy(*key).agg(F.max("trade_date").alias("as_of"))


def chart_titles(spec: DataFrame, as_of_report: DataFrame, variants_as_of: DataFrame) -> DataFrame:
    """The daily report's title per symbol and the six variant titles.

    `as_of_report` has (symbol, as_of) of the report series; `variants_as_of`
    the (symbol, roll_rule, backadjusted) keys of the variant series.
    """
    names = spec.select("symbol", "name")
    daily = as_of_report.join(names, "symbol").select(
        "symbol", F.lit("daily").alias("style"), F.lit("open_interest").alias("roll_rule"),
        F.lit(False).alias("backadjusted"), daily_title(F.col("name"), F.col("symbol"), F.col("as_of")).alias("title"))
    variant = variants_as_of.join(names, "symbol").select(
        "symbol", F.lit("variant").alias("style"), "roll_rule", "backadjusted",
        variant_title(F.col("name"), F.col("symbol"), F.col("roll_rule"), F.col("backadjusted")).alias("title"))
    return daily.unionByName(variant)


def chart_package(report_series: DataFrame, instruments: DataFrame, spec: DataFrame) -> DataFrame:
    """Titled panels of every instrument's report series; the instrument's list position is its page."""
    panels = chart_panels(report_series, ["symbol"])
    as_of = series_as_of(report_series, ["symbol"])
    titles = as_of.join(spec.select("symbol", "name"), "symbol").select(
        "symbol", daily_title(F.col("name"), F.col("symbol"), F.col("as_of")).alias("title"))
    pages = instruments.select("symbol", F.col("ordinal").alias("page")).join(titles, "symbol")
    return panels.join(pages, "symbol").select("symbol", "page", "title", *PANEL_COLUMNS)


def variant_report(variants: DataFrame, spec: DataFrame) -> DataFrame:
    """Six titled pages per symbol (each rule raw then adjusted), each with three panels."""
    key = ["symbol", "roll_rule", "backadjusted"]
    panels = chart_panels(variants, key)
    rule_pos = F.coalesce(*[F.when(F.col("roll_rule") == r, F.lit(i)) for i, r in enumerate(ROLL_RULES)])
    page = (rule_pos * 2 + F.col("backadjusted").cast("int")).cast("int")
    titles = variants.select(*key).distinct().join(spec.select("symbol", "name"), "symbol").select(
        *key, page.alias("page"),
        variant_title(F.col("name"), F.col("symbol"), F.col("roll_rule"), F.col("backadjusted")).alias("title"))
    return panels.join(titles, key).select("roll_rule", "backadjusted", "symbol", "page", "title", *PANEL_COLUMNS)


def latest_snapshot(series_with_ema: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per symbol, the newest bar of its report series with its EMA, as the report header shows it."""
    row = F.struct("trade_date", "code", "close", "ema")
    last = series_with_ema.groupBy("symbol").agg(F.max_by(row, "trade_date").alias("r"))
    return last.join(instruments.select("symbol", "name"), "symbol").select(
        "symbol", "name", F.col("r.trade_date").alias("as_of"), F.col("r.code").alias("code"),
        F.col("r.close").alias("close"), F.col("r.ema").alias("ema"))


def roll_report(segments: DataFrame, gaps: DataFrame) -> DataFrame:
    """One line per effective roll: previous and new contract, roll date, entry date and gap."""
    w = Window.partitionBy("symbol", "roll_rule").orderBy("seq")
    segs = segments.select(
        "symbol", "roll_rule", "seq", F.lag("code").over(w).alias("from_code"), F.col("code").alias("to_code"),
        F.lag("roll_date").over(w).alias("roll_date"), "entry_date",
    ).where(F.col("from_code").isNotNull())
    return segs.join(gaps, ["symbol", "roll_rule", "seq"], "left").select(
        "symbol", "roll_rule", "seq", "from_code", "to_code", "roll_date", "entry_date", "gap_date", "gap")


def front_contracts(series: DataFrame, segments: DataFrame) -> DataFrame:
    """Per (symbol, rule): the contract of the series' last bar, its entry date and rows it supplies.

    `series` is the de-duplicated series (symbol, roll_rule, trade_date, seq,
    code); `segments` the admitted contracts with entry dates. Every step is a
    partial aggregation per series key.
    """
    last = series.groupBy("symbol", "roll_rule").agg(
        F.max_by(F.struct("seq", "code"), "trade_date").alias("front"), F.max("trade_date").alias("as_of"))
    rows = series.groupBy("symbol", "roll_rule", "seq").agg(F.count(F.lit(1)).alias("front_rows"))
    out = last.select("symbol", "roll_rule", "as_of", F.col("front.seq").alias("seq"),
                      F.col("front.code").alias("code"))
    out = out.join(segments.select("symbol", "roll_rule", "seq", "entry_date"), ["symbol", "roll_rule", "seq"])
    return out.join(rows, ["symbol", "roll_rule", "seq"]).select(
        "symbol", "roll_rule", "as_of", "code", "entry_date", F.col("front_rows").cast("bigint").alias("front_rows"))


def report_digest(old: tuple[DataFrame, DataFrame], new: tuple[DataFrame, DataFrame], instruments: DataFrame) -> DataFrame:
    """What changed between two reports, per chart: trends that turned, contracts that rolled, charts without new data.

    Each report is given by its `trend_summary` and `latest_snapshot`.
    """
    k = ["symbol", "timeframe"]
    rows = old[0].select(*k).unionByName(new[0].select(*k)).distinct()
    for side, (trends, snapshots) in (("old", old), ("new", new)):
        rows = rows.join(trends.select(*k, F.col("trend").alias(f"{side}_trend")), k, "left").join(
            snapshots.select("symbol", F.col("code").alias(f"{side}_code"), F.col("as_of").alias(f"{side}_date")), "symbol", "left")
    differ = lambda name: ~F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}"))
    fresh = F.col("old_date").isNull() | F.coalesce(F.col("new_date") > F.col("old_date"), F.lit(False))
    return rows.join(instruments.select("symbol", "name"), "symbol").select(
        *k, "name", "old_trend", "new_trend", differ("trend").alias("turned"), "old_code", "new_code",
        differ("code").alias("rolled"), "old_date", "new_date", (~fresh).alias("stale"))
