"""Forward curves: what each delivery month costs on a trading day, against the nearest one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contango.functions.codes import contract_code
from contango.schemas import MONTH_LETTERS


def forward_curve(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per tracked symbol and trading day, the contracts with a close in delivery order.

    `months_out` and `spread` compare a contract with the nearest one of that
    day. All listed months count. The window is keyed by symbol and date, so a
    symbol with most of the bars spreads over its dates.
    """
    month = F.col("year") * 12 + F.expr(f"locate(month_code, '{MONTH_LETTERS}')")
    day = Window.partitionBy("symbol", "trade_date").orderBy("_month")
    rows = bars.where("close is not null").join(instruments.select("symbol").distinct(), "symbol", "left_semi")
    return rows.withColumn("_month", month).select(
        "symbol", "trade_date", (F.row_number().over(day) - 1).alias("position"), "code",
        (F.col("_month") - F.first("_month").over(day)).cast("int").alias("months_out"), "close",
        (F.col("close") - F.first("close").over(day)).alias("spread"))


def constant_maturity(bars: DataFrame, instruments: DataFrame, days_out=(30, 90, 180, 360)) -> DataFrame:
    """Per tracked symbol, trading day and distance to delivery: the price between the two contracts around it.

    `close` lies on the straight line through the closes of the nearest
    contract on each side; where one is missing there is no row. A bar's
    distance is that to the first day of the delivery month, which also tells
    the contract again, so the one aggregation by symbol and day handles numbers only.
    A day's contracts are brought together first: before that, hardly two bars of a task share a day.
    """
    first_day = F.make_date("year", F.instr(F.lit(MONTH_LETTERS), F.col("month_code")), F.lit(1))
    rows = bars.where("close is not null").join(instruments.select("symbol").distinct(), "symbol", "left_semi").select(
        "symbol", "trade_date", "close", F.date_diff(first_day, "trade_date").alias("out"))
    out, found = F.col("out"), []
    for d in days_out:
        near, far = F.when(out <= d, out), F.when(out >= d, out)
        found += [F.max(near).alias(f"near_{d}"), F.max_by("close", near).alias(f"near_close_{d}"),
                  F.min(far).alias(f"far_{d}"), F.min_by("close", far).alias(f"far_close_{d}")]
    sides = F.array(*[F.struct(F.lit(d).alias("days_out"), *[F.col(f"{c}_{d}").alias(c) for c in (
        "near", "near_close", "far", "far_close")]) for d in days_out])
    day = rows.repartition("symbol", "trade_date").groupBy("symbol", "trade_date").agg(*found).select("symbol", "trade_date", F.inline(sides))

    def code(side: str):
        month = F.date_add("trade_date", F.col(side))
        return contract_code("symbol", F.substring(F.lit(MONTH_LETTERS), F.month(month), F.lit(1)), F.year(month))

    low, high = F.least("near_close", "far_close"), F.greatest("near_close", "far_close")
    line = F.col("near_close") + (F.col("far_close") - F.col("near_close")) * (
        (F.col("days_out") - F.col("near")) / (F.col("far") - F.col("near")))
    close = F.when(F.col("near") == F.col("far"), F.col("near_close")).otherwise(F.greatest(low, F.least(high, line)))
    return day.where("near is not null and far is not null").select(
        "symbol", "trade_date", "days_out", code("near").alias("near_code"), code("far").alias("far_code"), close.alias("close"))
