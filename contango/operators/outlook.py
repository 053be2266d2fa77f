"""What the rolls and the report's charts tell about the days ahead: trends, lasting rolls and the next roll dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contango.operators import timeseries as ts
from contango.operators.correlations import pairwise_correlations
from contango.operators.report import timeframe_rows
from contango.operators.splice import SERIES_KEY
from contango.schemas import MONTH_LETTERS

# Close and EMA that differ by no more than this share of the EMA are level.
LEVEL = 1e-9


def trend_summary(series: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per symbol and timeframe: the side of its EMA that the close is on, since when and for how many bars.

    Rows lacking a close or an EMA are passed over and do not end a run.
    """
    k = ["symbol", "timeframe"]
    gap = F.col("close") - F.col("ema")
    side = F.when(F.abs(gap) <= LEVEL * F.abs("ema"), "flat").when(gap > 0, "up").otherwise("down")
    rows = ts.ema(timeframe_rows(series, ["symbol"]), k).where("close is not null and ema is not null")
    by_date = Window.partitionBy(*k).orderBy("trade_date")
    rows = rows.select(*k, "trade_date", "close", "ema", side.alias("trend")).withColumns({
        "_nth": F.row_number().over(by_date), "_before": F.lag("trend").over(by_date)})
    turned = ~F.col("trend").eqNullSafe(F.col("_before"))
    found = rows.groupBy(*k).agg(
        F.max_by(F.struct("trade_date", "close", "ema", "trend"), "trade_date").alias("r"),
        F.max(F.when(turned, F.col("trade_date"))).alias("since"),
        (F.max("_nth") - F.max(F.when(turned, F.col("_nth"))) + 1).cast("bigint").alias("bars"))
    return found.join(instruments.select("symbol", "name"), "symbol").select(
        *k, "name", F.col("r.trade_date").alias("as_of"), "r.close", "r.ema", "r.trend", "since", "bars")


def trend_backtest(series: DataFrame) -> DataFrame:
    """What holding each series on its trend's side would have earned, per symbol, rule and timeframe, without costs.

    From one bar with a close and an EMA to the next, the side of the earlier
    one earns the change of the close. `drawdown` is the greatest fall of the
    running total below an earlier peak, or below its start.
    """
    k = [*SERIES_KEY, "timeframe"]
    rows = ts.ema(timeframe_rows(series, SERIES_KEY), k).where("close is not null and ema is not null")
    gap = F.col("close") - F.col("ema")
    side = F.when(F.abs(gap) <= LEVEL * F.abs("ema"), 0).otherwise(F.signum(gap).cast("int"))
    by_date = Window.partitionBy(*k).orderBy("trade_date")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select(*k, "trade_date", "close", side.alias("side"))
    rows = rows.withColumns({"_side": F.lag("side").over(by_date), "_close": F.lag("close").over(by_date)})
    earned = F.coalesce(F.col("_side") * (F.col("close") - F.col("_close")), F.lit(0.0))
    rows = rows.withColumn("total", F.sum(earned).over(so_far)).withColumn(
        "fall", F.greatest(F.max("total").over(so_far), F.lit(0.0)) - F.col("total"))
    return rows.groupBy(*k).agg(
        F.count("*").alias("bars"), F.count_if(F.col("side") != F.col("_side")).alias("turns"),
        F.round(F.max_by("total", "trade_date"), 6).alias("points"), F.round(F.max("fall"), 6).alias("drawdown"))


def market_correlations(audit: DataFrame) -> DataFrame:
    """How alike the daily returns of each two symbols are: `(symbol, other_symbol, days, correlation)`.

    `audit` has one series per symbol with its adjustment. A return is the
    change of the adjusted close over the previous raw one.
    """
    by_date = Window.partitionBy("symbol").orderBy("trade_date")
    adjusted = F.col("close") + F.col("adjustment")
    change = F.when(F.lag("close").over(by_date) > 0, (adjusted - F.lag(adjusted).over(by_date)) / F.lag("close").over(by_date))
    rows = audit.where("close is not null").select("symbol", "trade_date", F.round(change, 9).alias("x")).where("x is not null")
    within = F.when(F.col("r").isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "r")))
    return pairwise_correlations(rows).select("symbol", "other_symbol", "days", within.alias("correlation"))


def roll_stability(bars: DataFrame, contracts: DataFrame, schedule: DataFrame, oi_rolls: DataFrame) -> DataFrame:
    """Whether the new contract kept the greater open interest after each roll that a crossover set.

    Later days are those after the roll on which both contracts report open
    interest. Bars are joined by contract and paired by date, so a roll with
    a long history spreads over its days.
    """
    crossed = oi_rolls.where("from_crossover").select("symbol", "seq")
    rolls = schedule.where("roll_rule = 'open_interest'").join(crossed, ["symbol", "seq"]).select(
        "symbol", "seq", "from_code", "to_code", "roll_date")
    legs = rolls.select("symbol", "seq", "roll_date", F.explode(F.array(
        F.struct(F.col("from_code").alias("code"), F.lit(False).alias("new")),
        F.struct(F.col("to_code").alias("code"), F.lit(True).alias("new")))).alias("leg")).select(
            "symbol", "seq", "roll_date", "leg.*")
    oi = bars.where("open_interest is not null").select("code", "trade_date", "open_interest")
    days = oi.join(legs, "code").where("trade_date > roll_date").groupBy("symbol", "seq", "trade_date").agg(
        F.max(F.when(~F.col("new"), F.col("open_interest"))).alias("old_oi"),
        F.max(F.when(F.col("new"), F.col("open_interest"))).alias("new_oi"))
    ahead = F.col("new_oi") > F.col("old_oi")
    later = days.where("old_oi is not null and new_oi is not null").groupBy("symbol", "seq").agg(
        F.count("*").alias("later_days"), F.count_if(~ahead).alias("reversed_days"),
        F.min_by(ahead, "trade_date").alias("held"))
    ends = contracts.select(F.col("code").alias("from_code"), "last_date")
    return rolls.join(later, ["symbol", "seq"], "left").join(ends, "from_code").select(
        "symbol", "seq", "from_code", "to_code", "roll_date",
        F.coalesce("later_days", F.lit(0)).cast("bigint").alias("later_days"),
        F.coalesce("reversed_days", F.lit(0)).cast("bigint").alias("reversed_days"), "held",
        F.date_diff("last_date", "roll_date").alias("days_early"))


def delivery_month(code: str | Column) -> Column:
    """The first day of a contract's delivery month."""
    month = F.instr(F.lit(MONTH_LETTERS), F.substring(code, -5, 1))
    return F.make_date(F.substring(code, -4, 4).cast("int"), month, F.lit(1))


def roll_calendar(bars: DataFrame, contracts: DataFrame, schedule: DataFrame, segments: DataFrame,
                  crossovers: DataFrame) -> DataFrame:
    """Per symbol and rule: the contract in front, the one after it and the date the series should roll.

    The date keeps the symbol's usual lead before the delivery month (the lower
    median over past rolls) and is never in the past. A crossover on the last
    day is a roll that takes effect at once.
    """
    front = segments.groupBy(*SERIES_KEY).agg(F.max_by("code", "seq").alias("front_code"))
    chain = contracts.select(F.col("code").alias("front_code"), F.col("next_code"), "last_date")
    today = contracts.groupBy("symbol").agg(F.max("last_date").alias("today"))
    lead = schedule.withColumn("lead", F.date_diff(delivery_month("from_code"), "roll_date")).groupBy(*SERIES_KEY).agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lead)").cast("int").alias("lead_days"))
    newest = bars.join(front.select(F.col("front_code").alias("code")).distinct(), "code", "left_semi").groupBy(
        F.col("code").alias("front_code")).agg(F.max_by("open_interest", "trade_date").alias("open_interest"))
    crossed = crossovers.select(F.col("code").alias("front_code"), F.col("trade_date").alias("today"),
                                F.lit(True).alias("crossed"))
    rows = (front.join(chain, "front_code").join(newest, "front_code").join(today, "symbol")
            .join(lead, SERIES_KEY, "left").join(crossed, ["front_code", "today"], "left"))
    pending = F.coalesce((F.col("roll_rule") == "open_interest") & F.col("crossed"), F.lit(False))
    usual = F.date_sub(delivery_month("front_code"), F.col("lead_days"))
    expected = F.when(F.col("pending"), F.col("today")).when(
        F.col("next_code").isNotNull() & F.col("lead_days").isNotNull(), F.greatest(usual, F.date_add("today", 1)))
    return rows.withColumn("pending", pending).select(
        *SERIES_KEY, "front_code", "next_code", "last_date", "open_interest", "lead_days", "pending",
        expected.alias("expected_roll"))
