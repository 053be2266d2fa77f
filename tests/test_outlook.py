"""Trends, lasting rolls and expected rolls on small hand-traced chains."""

import datetime as dt
import math
import random

import pytest

from contango.operators import correlations as CO
from contango.operators import outlook as O
from contango.operators.splice import Splice
from tests.builders import bars_frame, chain_frame


def day(m, d, y=2018):
    return dt.date(y, m, d)


def splice(spark, contracts):
    return Splice(bars_frame(spark, "ES", list(contracts.items())), chain_frame(spark, "ES", list(contracts)))


# Made-up chain: June passes March for one day only, September passes June for good on its last common day.
CHAIN = {
    "ESH2018": {day(3, 1): (1, 9), day(3, 2): (1, 5), day(3, 5): (1, 5), day(3, 6): (1, None), day(3, 7): (1, 2)},
    "ESM2018": {day(3, 1): (1, 1), day(3, 2): (1, 6), day(3, 5): (1, 5), day(3, 6): (1, 8), day(3, 7): (1, 8),
                day(6, 8): (1, 4)},
    "ESU2018": {day(3, 7): (1, 1), day(6, 8): (1, 5), day(9, 10): (1, 3)},
    "ESZ2018": {day(6, 7): (1, 2)},
}


def test_roll_stability_counts_days_after_the_roll(spark):
    sp = splice(spark, CHAIN)
    rows = O.roll_stability(sp.bars, sp.contracts, sp.schedule, sp.oi_rolls).orderBy("seq").collect()
    assert [tuple(r) for r in rows] == [
        ("ES", 0, "ESH2018", "ESM2018", day(3, 2), 2, 1, False, 5),
        ("ES", 1, "ESM2018", "ESU2018", day(6, 8), 0, 0, None, 0),
    ]


def calendar(sp):
    rows = O.roll_calendar(sp.bars, sp.contracts, sp.schedule, sp.segments, sp.crossovers).collect()
    assert all(r.symbol == "ES" for r in rows) and len(rows) == 3
    return {r.roll_rule: tuple(r)[2:] for r in rows}


def test_roll_calendar_never_expects_a_past_date(spark):
    # December has no bar from September's last day on, so September stays in front. Leads: -6, -7 and -9 days,
    # by open interest -1, -7 and -9, and by month 0.
    front = ("ESU2018", "ESZ2018", day(9, 10), 3.0)
    assert calendar(splice(spark, CHAIN)) == {
        "expiration": (*front, -7, False, day(9, 11)),
        "open_interest": (*front, -7, False, day(9, 11)),
        "exp_month": (*front, 0, False, day(9, 11)),
    }


def test_roll_calendar_keeps_the_usual_lead(spark):
    # Made-up chain: March ended nine days before its month; the others share their last day and have not rolled.
    got = calendar(splice(spark, {
        "ESH2018": {day(2, 20): 1}, "ESM2018": {day(2, 21): 1}, "ESU2018": {day(2, 21): 1}, "ESZ2018": {day(2, 21): 1}}))
    assert got["expiration"] == ("ESM2018", "ESU2018", day(2, 21), None, 9, False, day(5, 23))


def test_roll_calendar_crossover_on_the_last_day_is_pending(spark):
    # Made-up chain: the stop rule leaves no roll, and June passes March on the last stored day.
    sp = splice(spark, {
        "ESH2018": {day(3, 1): (1, 9), day(3, 2): (1, 5)},
        "ESM2018": {day(3, 1): (1, 1), day(3, 2): (1, 6)},
        "ESU2018": {day(3, 2): (1, 1)},
    })
    got = calendar(sp)
    assert got["open_interest"] == ("ESH2018", "ESM2018", day(3, 2), 5.0, None, True, day(3, 2))
    assert got["expiration"] == ("ESH2018", "ESM2018", day(3, 2), 5.0, None, False, None)


def test_trend_runs_skip_rows_without_close(spark):
    # 20 level closes start the average; then up, a day without a close, up again, and for the second symbol down.
    first = day(1, 1)
    dates = [first + dt.timedelta(days=i) for i in range(24)]
    closes = {"AA": [10.0] * 20 + [9.0, 12.0, None, 13.0], "BB": [10.0] * 24, "CC": [10.0] * 19 + [None] * 5}
    series = spark.createDataFrame(
        [(s, d, c, c, c, c, 1.0, None) for s, values in closes.items() for d, c in zip(dates, values)],
        "symbol string, trade_date date, open double, high double, low double, close double, volume double, "
        "open_interest double")
    names = spark.createDataFrame([(s, f"Made-up {s}") for s in closes], "symbol string, name string")
    got = {(r.symbol, r.timeframe): r for r in O.trend_summary(series, names).collect()}
    assert set(got) == {("AA", "daily"), ("BB", "daily")}  # too few weeks and months for an average
    aa, bb = got["AA", "daily"], got["BB", "daily"]
    assert (aa.trend, aa.since, aa.as_of, aa.bars, aa.close) == ("up", dates[21], dates[23], 2, 13.0)
    assert (bb.trend, bb.since, bb.bars, bb.name) == ("flat", dates[19], 5, "Made-up BB")


def test_correlations_of_each_pair_over_its_common_days(spark, monkeypatch):
    """Equal to a plain calculation, with gaps, level series, one common day and several blocks; no row per pair and day."""
    monkeypatch.setattr(CO, "BLOCK", 3)
    rnd, days = random.Random(3), [day(1, 1) + dt.timedelta(days=i) for i in range(60)]
    common = [rnd.gauss(0, 0.01) for _ in days]
    xs = {f"S{i:02}": {d: round(c * (i % 3) + rnd.gauss(0, 0.01), 9) for d, c in zip(days, common) if rnd.random() < 0.7}
          for i in range(25)}
    xs |= {"LEVEL": {d: 0.003 for d in days}, "ONCE": {days[5]: 0.1}, "LATER": {day(5, 1): 0.1, day(5, 2): 0.2},
           "JUMP": {d: 1e6 if i == 0 else 0.001 + i * 1e-9 for i, d in enumerate(days)}}
    want = {}
    for s in xs:
        for o in xs:
            both = sorted(xs[s].keys() & xs[o].keys())
            if s < o and both:
                x, y = [xs[s][d] for d in both], [xs[o][d] for d in both]
                mx, my = math.fsum(x) / len(x), math.fsum(y) / len(y)
                r = None if len(set(x)) == 1 or len(set(y)) == 1 else math.fsum((p - mx) * (q - my) for p, q in zip(x, y)) / math.sqrt(
                    math.fsum((p - mx) ** 2 for p in x) * math.fsum((q - my) ** 2 for q in y))
                want[s, o] = len(both), r
    rows = spark.createDataFrame([(s, d, x) for s, by in xs.items() for d, x in by.items()], "symbol string, trade_date date, x double")
    found = CO.pairwise_correlations(rows)
    got = {(r.symbol, r.other_symbol): (r.days, r.r) for r in found.collect()}
    assert got.keys() == want.keys() and found.count() == len(want)
    for pair, (n, r) in want.items():
        assert got[pair] == (n, r if r is None else pytest.approx(r, rel=1e-9, abs=1e-9)), pair
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
