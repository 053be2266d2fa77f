"""Hand-traced splices: every roll rule and each quirk of the splice semantics."""

import datetime as dt

import pytest

from contango.operators.splice import Splice
from tests.builders import bars_frame, chain_frame, parse_splice

def D(m, d):
    return dt.date(2018, m, d)

GOLDEN = {
    "ESH2018": {D(3, 7): (100, 900), D(3, 8): (101, 500), D(3, 9): (102, 300), D(3, 12): (103, 100)},
    "ESM2018": {D(3, 7): (104, 400), D(3, 8): (106, 600), D(3, 12): (109, 900), D(6, 7): (110, 800),
                D(6, 8): (111, 700)},
    "ESU2018": {D(3, 7): (108, 450), D(6, 7): (112, 800), D(6, 8): (114, 600), D(7, 2): (115, 900)},
    "ESZ2018": {D(6, 8): (118, 10), D(7, 2): (119, 20)},
    "ESH2019": {D(7, 2): (122, 5)},
}

# Per rule: (month letter, raw close, adjusted close) by date, roll dates and gaps.
EXPECTED = {
    "open_interest": (
        ["H,100,108", "M,106,109", "H,102,105", "M,109,112", "M,110,113", "U,114,114", "U,115,115"],
        [D(3, 8), D(6, 8)], [5.0, 3.0]),
    "expiration": (
        ["H,100,109", "H,101,110", "H,102,111", "M,109,112", "M,110,113", "U,114,114", "U,115,115"],
        [D(3, 12), D(6, 8)], [6.0, 3.0]),
    "exp_month": (
        ["M,104,106", "M,106,108", "H,102,104", "M,109,111", "U,112,112", "U,114,114", "U,115,115"],
        [D(3, 1), D(6, 1)], [4.0, 2.0]),
}


@pytest.fixture(scope="module")
def golden(spark):
    bars = bars_frame(spark, "ES", list(GOLDEN.items()))
    return Splice(bars, chain_frame(spark, "ES", list(GOLDEN)), checkpoint=False)


@pytest.mark.parametrize("rule", sorted(EXPECTED))
def test_golden_series(golden, rule):
    rows, rolls, gaps = EXPECTED[rule]
    raw = {r.trade_date: r for r in golden.continuous(False).where(f"roll_rule = '{rule}'").collect()}
    adj = {r.trade_date: r for r in golden.continuous(True).where(f"roll_rule = '{rule}'").collect()}
    got = [f"{raw[d].code[2]},{raw[d].close:.0f},{adj[d].close:.0f}" for d in sorted(raw)]
    assert got == rows
    sched = golden.schedule.where(f"roll_rule = '{rule}'").orderBy("seq").collect()
    assert [r.roll_date for r in sched] == rolls
    g = golden.gaps.where(f"roll_rule = '{rule}'").orderBy("seq").collect()
    assert [r.gap for r in g] == gaps


def test_golden_diagnostics(golden):
    diag = {r.roll_rule: r for r in golden.diagnostics().collect()}
    assert diag["open_interest"].show_through_rows == 1
    assert diag["expiration"].show_through_rows == 0
    assert diag["exp_month"].show_through_rows == 1
    assert all(r.cut_by_stop_rule and r.rolls == 2 and r.series_rows == 7 for r in diag.values())


EDGE_CASES = [
    ("backward roll, skipped contract", "expiration", "2:10 10:11; 3:20 5:21; 8:30 10:31 11:32",
     "2:30 10:31 11:32"),
    ("two gaps on one date", "expiration", "2:10 3:11; 5:20; 5:30 8:31", "2:20 3:21 5:30 8:31"),
    ("crossover on the newest date", "open_interest",
     "2:10/9 3:11/5; 2:20/6 3:21/7 4:22/3; 3:30/1 4:31/4; 4:40/1", "2:20 3:21 4:22"),
    ("missing close at the roll", "expiration", "2:10 3:11; 3:null 4:22", "2:10 3:null 4:22"),
    ("single contract", "expiration", "2:10 3:11", "2:10 3:11"),
]


@pytest.mark.parametrize("case,rule,contracts,expected", EDGE_CASES, ids=[c[0] for c in EDGE_CASES])
def test_edge_cases(spark, case, rule, contracts, expected):
    letters = "FGHJKMNQUVXZ"
    codes = [f"T{letters[i]}2018" for i in range(len(parse_splice(contracts)))]
    bars = bars_frame(spark, "T", list(zip(codes, parse_splice(contracts))))
    sp = Splice(bars, chain_frame(spark, "T", codes), (rule,), checkpoint=False)
    got = " ".join(f"{r.trade_date.day}:{'null' if r.close is None else f'{r.close:.0f}'}"
                   for r in sp.continuous(True).orderBy("trade_date").collect())
    assert got == expected


def test_skipped_contract_counted(spark):
    text = "2:10 10:11; 3:20 5:21; 8:30 10:31 11:32"
    codes = ["TF2018", "TG2018", "TH2018"]
    bars = bars_frame(spark, "T", list(zip(codes, parse_splice(text))))
    sp = Splice(bars, chain_frame(spark, "T", codes), ("expiration",), checkpoint=False)
    (d,) = sp.diagnostics().collect()
    assert d.skipped_contracts == 1 and d.rolls == 2
    segs = sp.segments.orderBy("seq").collect()
    assert [(s.seq, s.entry_date.day) for s in segs] == [(0, 2), (2, 10)]
    assert segs[-1].roll_date is None


def test_unknown_rule_is_an_error(spark):
    bars = bars_frame(spark, "T", [("TF2018", {2: 10.0})])
    with pytest.raises(ValueError):
        Splice(bars, chain_frame(spark, "T", ["TF2018"]), ("expiry",))


def test_checkpointed_splice_matches(spark):
    bars = bars_frame(spark, "ES", list(GOLDEN.items()))
    chain = chain_frame(spark, "ES", list(GOLDEN))
    a = Splice(bars, chain, checkpoint=True).variants().collect()
    b = Splice(bars, chain, checkpoint=False).variants().collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_operator_level_functions(spark):
    from contango.operators import splice as SP

    bars = bars_frame(spark, "ES", list(GOLDEN.items()))
    chain = chain_frame(spark, "ES", list(GOLDEN))
    closes = [r.close for r in SP.continuous_futures(bars, chain, "open_interest", True).orderBy("trade_date").collect()]
    assert closes == [108.0, 109.0, 105.0, 112.0, 113.0, 114.0, 115.0]
    audit = SP.continuous_futures_audit(bars, chain, "expiration").orderBy("trade_date").collect()
    assert [r.adjustment for r in audit] == [9.0, 9.0, 9.0, 3.0, 3.0, 0.0, 0.0]
    assert SP.roll_variants(bars, chain).count() == 42
