"""Chart labels, titles and candle bodies as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Axis label formats of the three panels and of the report title and file stamp.
DAILY_LABEL = "MMM d"
WEEKLY_LABEL = "MMM yy''"
MONTHLY_LABEL = "MMM yyyy"
TITLE_DATE = "MM/d/yy"
STAMP = "MM_dd_yy"

TIMEFRAME_LABELS = {"daily": DAILY_LABEL, "weekly": WEEKLY_LABEL, "monthly": MONTHLY_LABEL}


def label_columns(date: str | Column = "trade_date") -> dict[str, Column]:
    d = F.col(date) if isinstance(date, str) else date
    return {
        "daily_label": F.date_format(d, DAILY_LABEL),
        "weekly_label": F.date_format(d, WEEKLY_LABEL),
        "monthly_label": F.date_format(d, MONTHLY_LABEL),
        "title_date": F.date_format(d, TITLE_DATE),
        "stamp": F.date_format(d, STAMP),
    }


def timeframe_label(timeframe: str | Column = "timeframe", date: str | Column = "trade_date") -> Column:
    """The axis label of a bar in its panel's format."""
    tf = F.col(timeframe) if isinstance(timeframe, str) else timeframe
    d = F.col(date) if isinstance(date, str) else date
    expr = None
    for name, fmt in TIMEFRAME_LABELS.items():
        expr = (F.when(tf == name, F.date_format(d, fmt)) if expr is None
                else expr.when(tf == name, F.date_format(d, fmt)))
    return expr


def date_labels(dates: DataFrame, date: str = "trade_date") -> DataFrame:
    """One row per date with its daily, weekly, monthly, title and stamp labels."""
    return dates.select(date).withColumns(label_columns(date))


def candle_columns() -> dict[str, Column]:
    """Direction and body of a candle; all NULL when open or close is missing."""
    o, c = F.col("open"), F.col("close")
    known = o.isNotNull() & c.isNotNull()
    return {
        "is_up": F.when(known, c >= o),
        "body_low": F.when(known, F.least(o, c)),
        "body_high": F.when(known, F.greatest(o, c)),
    }


def candles(series: DataFrame) -> DataFrame:
    return series.withColumns(candle_columns())


def daily_title(name: Column, symbol: Column, as_of: Column) -> Column:
    """`<name> (<symbol>)`, the as-of date, and the roll rule, on three lines."""
    return F.concat(name, F.lit(" ("), symbol, F.lit(")\n"), F.date_format(as_of, TITLE_DATE),
                    F.lit("\nRoll: open_interest"))


def variant_title(name: Column, symbol: Column, roll_rule: Column, backadjusted: Column) -> Column:
    """`<name> (<symbol>) \\n Roll: <rule>`, plus `, backadjusted` for adjusted series."""
    return F.concat(name, F.lit(" ("), symbol, F.lit(") \n Roll: "), roll_rule,
                    F.when(backadjusted, F.lit(", backadjusted")).otherwise(F.lit("")))
