"""Random chains spliced in one Spark run, each symbol compared with a line-by-line model of the rules."""

import datetime as dt
import math
import random

import pytest

from contango.operators.splice import Splice
from tests.builders import BAR_SCHEMA

RULES = ("expiration", "exp_month", "open_interest")
START = dt.date(2018, 1, 1)


def model(contracts: list[dict], rule: str, seen: set | None = None) -> dict:
    """{date: (code index, raw close, adjusted close)} by the rules, for contracts in chain order.

    `seen` collects which quirks the chain exercised.
    """
    seen = set() if seen is None else seen
    n = len(contracts)
    last = [max(c) for c in contracts]
    first = [min(c) for c in contracts]
    rolls, prev = [], dt.date(1900, 1, 1)
    for i in range(n - 1):
        if rule == "expiration":
            r = last[i]
        elif rule == "exp_month":
            r = (last[i] - dt.timedelta(days=1)).replace(day=1)
        else:
            cur, nxt = contracts[i], contracts[i + 1]
            xs = sorted(d for d in cur if d in nxt and cur[d][1] is not None and nxt[d][1] is not None
                        and nxt[d][1] > cur[d][1] and d > prev)
            r = xs[0] if xs else last[i]
            prev = r
        rolls.append(r)
    k = next((i for i in range(1, len(rolls)) if rolls[i] == rolls[i - 1]), None)
    if k is not None:
        seen.add("stop rule")
    if any(b < a for a, b in zip(rolls, rolls[1:])):
        seen.add("backward roll")
    kept = rolls if k is None else rolls[:k - 1]
    segs, e = [(0, first[0])], (kept[0] if kept else None)
    for i in range(1, len(kept) + 1):
        if last[i] >= e:
            segs.append((i, e))
            e = kept[i] if i < len(kept) else None
        else:
            seen.add("skipped contract")
    entry = dict(segs)
    series = {}
    for i, ent in segs:
        for d, (c, _) in contracts[i].items():
            if d >= ent and (d not in series or series[d][0] < i):
                series[d] = (i, c)
    if any(i != max(j for j, ent in segs if ent <= d) for d, (i, _) in series.items()):
        seen.add("show-through")
    gaps = {}
    for (p, ep), (i, ei) in zip(segs, segs[1:]):
        en = min(d for d in contracts[i] if d >= ei)
        after = [d for d in contracts[p] if d >= max(ep, rolls[p])]
        ex = min(after) if after else None
        ci = contracts[i][en][0]
        cp = contracts[p][ex][0] if ex else None
        if en in gaps:
            seen.add("two gaps on one date")
        if ci is None or cp is None:
            seen.add("missing close at a roll")
        gaps[en] = (ci - cp) if ci is not None and cp is not None else 0.0
    out = {}
    for d, (i, c) in series.items():
        adj = sum(g for gd, g in gaps.items() if gd > d)
        out[d] = (i, c, None if c is None else c + adj)
    return out


def random_symbol(rng: random.Random) -> list[dict]:
    contracts = []
    for i in range(rng.randint(1, 6)):
        lo = rng.randint(0, 40) + 15 * i
        span = rng.randint(1, 45)
        days = sorted(rng.sample(range(lo, lo + span), rng.randint(1, min(12, span))))
        bars = {}
        for d in days:
            close = None if rng.random() < 0.1 else float(rng.randint(1, 60))
            oi = None if rng.random() < 0.15 else float(rng.choice([1, 2, 3, 5, 8, 8, 13]))
            bars[START + dt.timedelta(days=d)] = (close, oi)
        contracts.append(bars)
    return contracts


@pytest.fixture(scope="module")
def random_world(spark):
    rng = random.Random(20270105)
    letters = "FGHJKMNQUVXZ"
    world, bars, chain = {}, [], []
    for s in range(60):
        symbol = f"R{s:02d}"
        contracts = random_symbol(rng)
        world[symbol] = contracts
        for i, c in enumerate(contracts):
            code = f"{symbol}{letters[i]}2018"
            chain.append((symbol, i, code))
            for d, (close, oi) in c.items():
                bars.append((symbol, code, letters[i], 2018, d, close, close, close, close, 1.0, oi))
    sp = Splice(spark.createDataFrame(bars, BAR_SCHEMA),
                spark.createDataFrame(chain, "symbol string, seq int, code string"), RULES)
    got = {}
    for r in sp.variants().collect():
        got.setdefault((r.symbol, r.roll_rule), {}).setdefault(r.trade_date, {})[r.backadjusted] = r
    return world, got


@pytest.mark.parametrize("rule", RULES)
def test_random_chains_match_model(random_world, rule):
    world, got = random_world
    letters = "FGHJKMNQUVXZ"
    for symbol, contracts in world.items():
        want = model(contracts, rule)
        have = got.get((symbol, rule), {})
        assert sorted(have) == sorted(want), symbol
        for d, (i, raw, adj) in want.items():
            row_raw, row_adj = have[d][False], have[d][True]
            assert row_raw.code == f"{symbol}{letters[i]}2018", (symbol, d)
            for value, expected in ((row_raw.close, raw), (row_adj.close, adj)):
                assert (value is None and expected is None) or math.isclose(value, expected), (symbol, d)


def test_random_chains_cover_the_quirks(random_world):
    world, _ = random_world
    seen = set()
    for contracts in world.values():
        for rule in RULES:
            model(contracts, rule, seen)
    assert seen >= {"stop rule", "backward roll", "skipped contract", "two gaps on one date",
                    "missing close at a roll", "show-through"}
