"""Jobs over one made-up instrument whose every result can be worked out by hand.

March trades on the 5th to 7th of January, June on the 6th to 8th, September
never and December on the 8th. By open interest the series goes to June on
the 6th (13 against 11) and to December on the 8th (20 against 16).
"""

import datetime as dt

import pytest

from contango import schemas
from contango.plans import queries as Q

NAME = "Made-up Index"
BARS = {
    "ESH2026": {5: (10, 9), 6: (11, 5), 7: (12, 1)},
    "ESM2026": {6: (13, 6), 7: (15, 8), 8: (16, 8)},
    "ESZ2026": {8: (20, 1)},
}
HEAD = "Date,Open,High,Low,Last,Change,Settle,Volume,Open Interest\n"


def jan(day):
    return dt.date(2026, 1, day)


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("market"))
    at = lambda hour: dt.datetime(2027, 1, 5, hour)
    ends = {"ESH2026": dt.date(2026, 3, 1), "ESM2026": dt.date(2026, 6, 1), "ESU2026": dt.date(2026, 12, 1),
            "ESZ2026": dt.date(2026, 12, 30)}
    # Made-up responses: December's second one is in order, September gets none that is.
    body = HEAD + "2026-01-08,,,,21,,21,1,1\n2026-01-09,,,,22,,22,1,1\n"
    tables = {
        "instruments": (schemas.INSTRUMENTS, [("ES", None, NAME, None, "HMUZ", "HMUZ", 2026, 4)]),
        "contract_catalog": (schemas.CATALOG, [(c, f"{NAME}, {c}", None, at(1), None, d) for c, d in ends.items()]),
        "daily_bars": (schemas.DAILY_BARS, [
            (c, jan(d), None, None, None, float(close), None, None, 1.0, float(oi), at(0))
            for c, days in BARS.items() for d, (close, oi) in days.items()]),
        "downloads": (schemas.DOWNLOADS, [
            (1, "ESZ2026", at(1), 429, None, "{}"), (2, "ESZ2026", at(2), 200, "text/csv", body),
            (3, "ESU2026", at(1), None, None, None), (4, "ESU2026", at(3), 429, None, "{}")]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def daily_closes(report, where="true"):
    return [r.close for r in report.where("timeframe = 'daily'").where(where).orderBy("trade_date").collect()]


def test_catalog_and_contracts(spark, market):
    assert rows(Q.first_n_rows(spark, market, 2), "code") == [
        ("ESH2026", f"{NAME}, ESH2026", dt.date(2026, 3, 1)), ("ESM2026", f"{NAME}, ESM2026", dt.date(2026, 6, 1))]
    assert rows(Q.missing_chain_contracts(spark, market), "code") == [("ES", 2, "ESU2026", True)]
    assert rows(Q.contract_lifetimes(spark, market), "code")[:2] == [
        ("ESH2026", "ES", jan(5), jan(7), 3, 3, 3), ("ESM2026", "ES", jan(6), jan(8), 3, 3, 3)]
    assert rows(Q.contract_history(spark, market, "ESZ2026"), "code") == [
        ("ESZ2026", jan(8), None, None, None, 20.0, 1.0, 1.0)]
    assert rows(Q.resume_refresh(spark, market), "code") == [("ES", "ESU2026", 2, 429)]


def test_rolls_and_series_ends(spark, market):
    report = Q.roll_report(spark, market).where("roll_rule = 'open_interest'")
    assert rows(report, "seq") == [
        ("ES", "open_interest", 1, "ESH2026", "ESM2026", jan(6), jan(6), jan(6), 2.0),
        ("ES", "open_interest", 2, "ESM2026", "ESZ2026", jan(8), jan(8), jan(8), 4.0)]
    # Both rolls fall on the first of January by month, so that series stays in March.
    ends = {"exp_month": jan(7), "expiration": jan(8), "open_interest": jan(8)}
    assert rows(Q.series_as_of(spark, market), "roll_rule", "backadjusted") == [
        ("ES", rule, adjusted, end) for rule, end in ends.items() for adjusted in (False, True)]
    assert rows(Q.front_contracts(spark, market), "roll_rule") == [
        ("ES", "exp_month", jan(7), "ESH2026", jan(5), 3), ("ES", "expiration", jan(8), "ESZ2026", jan(8), 1),
        ("ES", "open_interest", jan(8), "ESZ2026", jan(8), 1)]


def test_panels_of_the_newest_bars(spark, market):
    assert [(r.trade_date, r.code) for r in Q.last_n_bars(spark, market, 2).orderBy("trade_date").collect()] == [
        (jan(7), "ESM2026"), (jan(8), "ESZ2026")]
    assert rows(Q.index_bars(spark, market, 3), "x") == [
        ("ES", 0, jan(6), 13.0, True), ("ES", 1, jan(7), 15.0, False), ("ES", 2, jan(8), 20.0, False)]
    assert rows(Q.latest_snapshot(spark, market), "symbol") == [("ES", NAME, jan(8), "ESZ2026", 20.0, None)]
