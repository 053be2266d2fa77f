"""Single-operator cases traced by hand."""

import datetime as dt
import math

from contango.functions import codes as FC
from contango.functions import labels as FL
from contango.operators import bars as B
from contango.operators import catalog as C
from contango.operators import rolls as R
from contango.operators import timeseries as TS
from contango.schemas import DAILY_BARS

NAN = float("nan")


def raw_rows(spark, rows):
    """Stored bars: (code, day, last, settle, open_interest); the rest is filler made up for the test."""
    ts = dt.datetime(2018, 2, 1)
    data = [(code, dt.date(2018, 1, day), 1.0, 2.0, 0.5, last, None, settle, 3.0, oi, ts)
            for code, day, last, settle, oi in rows]
    return spark.createDataFrame(data, DAILY_BARS)


def test_normalize_close_and_nan(spark):
    raw = raw_rows(spark, [("ESH2018", 1, None, 5.0, NAN), ("ESH2018", 2, NAN, 5.0, 1.0),
                           ("ESH2018", 3, 0.0, 5.0, 2.0), ("ESH2018", 4, None, None, None),
                           ("ES3", 5, 1.0, 1.0, 1.0), ("ESH2018-X", 6, 1.0, 1.0, 1.0)])
    out = B.normalize_bars(raw).orderBy("trade_date").collect()
    assert [r.close for r in out] == [5.0, 5.0, 0.0, None]
    assert out[0].open_interest is None
    assert {(r.symbol, r.month_code, r.year) for r in out} == {("ES", "H", 2018)}


def test_current_bars_keeps_latest_load_whole(spark):
    old, new = dt.datetime(2018, 1, 10), dt.datetime(2018, 1, 20)
    mk = lambda day, settle, ts: ("ESH2018", dt.date(2018, 1, day), None, None, None, None, None, settle, 1.0, 1.0, ts)
    rows = [mk(1, 1.0, old), mk(2, 1.0, old), mk(3, 9.0, old),  # an earlier load, longer
            mk(1, 2.0, new), mk(2, 2.0, new), mk(2, 2.0, new)]  # the latest load, one row written twice
    out = B.current_bars(spark.createDataFrame(rows, DAILY_BARS)).orderBy("trade_date").collect()
    assert [(r.trade_date.day, r.settle) for r in out] == [(1, 2.0), (2, 2.0)]


def test_active_contracts_boundary(spark):
    cat = spark.createDataFrame([("A", dt.date(2018, 10, 2)), ("B", dt.date(2018, 10, 1)), ("C", None)],
                                "code string, to_date date")
    assert [r.code for r in C.active_contracts(cat, "2019-01-01").collect()] == ["A"]


def test_select_contracts_length_rule(spark):
    cat = spark.createDataFrame([(c, dt.date(2018, 12, 1)) for c in ["SX2018", "SMZ2018", "SIZ2018", "SZ2018"]]
                                + [("SH2018", None)], "code string, to_date date")
    inst = spark.createDataFrame([("S",)], "symbol string")
    got = sorted(r.code for r in C.select_contracts(cat, inst).collect())
    assert got == ["SX2018", "SZ2018"]
    assert [r.code for r in C.catalog_quarantine(cat, inst).collect()] == ["SH2018"]
    prefix = sorted(r.code for r in C.contracts_with_prefix(cat, "S").collect())
    assert prefix == ["SH2018", "SIZ2018", "SMZ2018", "SX2018", "SZ2018"]


def test_chain_spec_last_year_and_chain(spark):
    inst = spark.createDataFrame([("ES", "E-mini", "HMUZ", 2018, 0), ("NQ", "Nasdaq", "HMUZ", 2018, 1)],
                                 "symbol string, name string, priced_cycle string, start_year int, ordinal int")
    cat = spark.createDataFrame([("ESZ2018", None), ("ESH2019", None), ("ESZ201X", None), ("NQH2019", None)],
                                "code string, to_date date")
    spec = C.chain_spec(inst, cat).collect()
    assert [(r.symbol, r.first_year, r.last_year) for r in spec] == [("ES", 2018, 2018)]
    chain = C.contract_chain(C.chain_spec(inst, cat)).orderBy("seq").collect()
    assert [(r.seq, r.code) for r in chain] == [(0, "ESH2018"), (1, "ESM2018"), (2, "ESU2018"), (3, "ESZ2018")]
    back = FC.parse_contract_codes(spark.createDataFrame([(r.code,) for r in chain], "code string")).collect()
    assert all(b.symbol == "ES" and b.code == c.code and b.month_code == c.month_code and b.year == c.year
               for b, c in zip(back, chain))


def test_parse_codes_shapes(spark):
    codes = ["ESZ2018", "AZ2026", "AA3", "AAZ2026-AAH2027", "AAWZ2026", "AA7Z2026", "ESA2018", "ESZ20188",
             "Z2026", "É1Z2026", " ESZ2018", "ESZ2018\n", "ES\nZ2018"]
    out = {r.code: (r.symbol, r.month_code, r.year)
           for r in FC.parse_contract_codes(spark.createDataFrame([(c,) for c in codes], "code string")).collect()}
    assert out["ESZ2018"] == ("ES", "Z", 2018)
    assert out["AZ2026"] == ("A", "Z", 2026)
    assert out["AAWZ2026"] == ("AAW", "Z", 2026)
    assert out["AA3"] == (None, None, None)
    assert out["AA7Z2026"] == ("AA7", "Z", 2026)
    others = ["AAZ2026-AAH2027", "ESA2018", "ESZ20188", "Z2026", "É1Z2026", " ESZ2018", "ESZ2018\n", "ES\nZ2018"]
    assert {out[c] for c in others} == {(None, None, None)}


def test_exp_month_roll_dates(spark):
    cc = spark.createDataFrame([("T", 0, 0, 2, "TH2018", "TM2018", dt.date(2018, 1, 1), dt.date(2018, 3, 16)),
                                ("U", 0, 0, 2, "UH2018", "UM2018", dt.date(2018, 1, 1), dt.date(2018, 3, 1))],
                               "symbol string, chain_seq int, i int, n int, code string, next_code string, "
                               "first_date date, last_date date")
    got = {r.symbol: r.roll_date for r in R.roll_dates_exp_month(cc).collect()}
    assert got == {"T": dt.date(2018, 3, 1), "U": dt.date(2018, 2, 1)}


def test_weekly_with_empty_week(spark):
    s = spark.createDataFrame([("T", dt.date(2018, 1, 2), 1.0, 2.0, 0.5, 1.5, 10.0, 5.0),
                               ("T", dt.date(2018, 1, 16), 1.0, 2.0, 0.5, 1.5, 20.0, 6.0)],
                              "symbol string, trade_date date, open double, high double, low double, close double, "
                              "volume double, open_interest double")
    out = TS.weekly_bars(s, ["symbol"]).orderBy("period_end").collect()
    assert [(r.period_end.day, r.is_empty, r.volume, r.close) for r in out] == [
        (7, False, 10.0, 1.5), (14, True, 0.0, None), (21, False, 20.0, 1.5)]


def test_ema_small_case(spark):
    s = spark.createDataFrame([("T", dt.date(2018, 1, d), c) for d, c in [(1, 1.0), (2, 2.0), (3, None), (4, 4.0)]],
                              "symbol string, trade_date date, close double")
    out = [r.ema for r in TS.ema(s, ["symbol"], span=3, min_periods=2).orderBy("trade_date").collect()]
    assert out[0] is None
    assert math.isclose(out[1], 5 / 3) and math.isclose(out[2], 5 / 3) and math.isclose(out[3], 37 / 11)


def test_labels_and_candles(spark):
    d = spark.createDataFrame([(dt.date(2018, 3, 7), 2.0, 1.0), (dt.date(2018, 3, 8), None, 1.0)],
                              "trade_date date, open double, close double")
    lab = FL.date_labels(d).orderBy("trade_date").first()
    assert (lab.daily_label, lab.weekly_label, lab.monthly_label, lab.title_date, lab.stamp) == (
        "Mar 7", "Mar 18'", "Mar 2018", "03/7/18", "03_07_18")
    c = FL.candles(d).orderBy("trade_date").collect()
    assert (c[0].is_up, c[0].body_low, c[0].body_high) == (False, 1.0, 2.0)
    assert (c[1].is_up, c[1].body_low, c[1].body_high) == (None, None, None)


def test_fetch_manifest(spark):
    sel = spark.createDataFrame([("ESZ2018",)], "code string")
    (r,) = FC.fetch_manifest(sel, "https://vendor.example/api/").collect()
    assert r.url == "https://vendor.example/api/CME/ESZ2018.csv?order=asc"
    assert r.storage_key == "data/raw_csv/futures/ES/daily/ESZ2018.csv"
    assert r.symbol == "ES"


def test_count_contracts_zero_mode(spark):
    sel = spark.createDataFrame([("full", "S", "SX2018")], "mode string, symbol string, code string")
    assert {r.mode: r.contracts for r in C.count_contracts(sel).collect()} == {"full": 1, "update": 0}
