"""Small hand-made inputs for the tests; all values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from contango.schemas import BAR_COLUMNS

BAR_SCHEMA = ("symbol string, code string, month_code string, year int, trade_date date, open double, "
              "high double, low double, close double, volume double, open_interest double")


def bars_frame(spark, symbol: str, contracts: list[tuple[str, dict]], year: int = 2018, month: int = 1):
    """Normalised bars from {day or date: close or (close, open interest)} per contract code."""
    rows = []
    for code, days in contracts:
        for day, value in days.items():
            close, oi = value if isinstance(value, tuple) else (value, None)
            d = day if isinstance(day, dt.date) else dt.date(year, month, day)
            c = None if close is None else float(close)
            rows.append((symbol, code, code[len(symbol)], int(code[-4:]), d, c, c, c, c, 1.0,
                         None if oi is None else float(oi)))
    return spark.createDataFrame(rows, BAR_SCHEMA).select(*BAR_COLUMNS)


def chain_frame(spark, symbol: str, codes: list[str]):
    return spark.createDataFrame([(symbol, i, c) for i, c in enumerate(codes)], "symbol string, seq int, code string")


def parse_splice(text: str) -> list[dict]:
    """`2:10/9 3:11; 5:20` -> one {day: (close, oi)} per contract, in chain order."""
    out = []
    for part in text.split(";"):
        days = {}
        for item in part.split():
            day, rest = item.split(":")
            close, _, oi = rest.partition("/")
            days[int(day)] = (None if close == "null" else float(close), float(oi) if oi else None)
        out.append(days)
    return out
