"""Vendor CSV parsing compared with a brute-force line-by-line parser."""

import datetime as dt
import math
import os
import re

import pandas as pd
import pytest

from contango.schemas import DOWNLOADS
from contango.sources import vendor_csv as V

HEADER = "Date,Open,High,Low,Last,Change,Settle,Volume"


def brute_reason(status, body):
    if status is None:
        return "no_response"
    if status != 200:
        return "http_error"
    if body is None:
        return "not_csv"
    lines = body.split("\n")
    lines = [l[:-1] if l.endswith("\r") else l for l in lines]
    nf = len(lines[0].split(","))
    if not lines[0].startswith(HEADER) or nf not in (8, 9):
        return "not_csv"
    if not body.endswith("\n"):
        return "malformed"
    for line in lines[1:-1]:
        f = line.split(",")
        if len(f) != nf or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", f[0]):
            return "malformed"
        try:
            dt.date.fromisoformat(f[0])
        except ValueError:
            return "malformed"
        for v in f[1:]:
            if v != "":
                try:
                    float(v)
                except ValueError:
                    return "malformed"
    return None


def brute_bars(rows):
    """Bars of each code's newest valid download, parsed line by line."""
    best = {}
    for fetch_id, code, requested_at, status, _, body in rows:
        if brute_reason(status, body) is None:
            if code not in best or (requested_at, fetch_id) > best[code][:2]:
                best[code] = (requested_at, fetch_id, body)
    out = []
    for code, (_, fetch_id, body) in best.items():
        lines = [l[:-1] if l.endswith("\r") else l for l in body.split("\n")]
        nf = len(lines[0].split(","))
        for line in lines[1:-1]:
            f = line.split(",")
            nums = [None if v == "" else float(v) for v in f[1:]]
            oi = nums[7] if nf == 9 else None
            out.append((code, dt.date.fromisoformat(f[0]), *nums[:7], oi, fetch_id))
    return out


def key(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


T0 = dt.datetime(2027, 1, 5, 7, 0)
# Response bodies made up for the test, covering each kind of bad response.
BODIES = [
    (1, "AAH2027", 0, 200, f"{HEADER},Open Interest\n2026-01-02,1,2,0.5,,,1.5,0,3\n2026-01-05,NaN,2,,1,0.1,1.5,7,4\n"),
    (2, "AAH2027", 5, 200, f"{HEADER},Prev. Day Open Interest\r\n2026-01-02,1,2,0.5,1.25,,1.5,0,3\r\n"),
    (3, "AAM2027", 0, 200, f"{HEADER}\n2026-01-02,1,2,0.5,,,1.5,0\n"),
    (4, "AAU2027", 0, 200, f"{HEADER},Open Interest\n2026-01-02,1,2,0.5,,,1.5,0,3\n2026-01-05,1,2"),
    (5, "AAU2027", 1, 429, '{"error":{"code":"RATE_LIMIT"}}'),
    (6, "AAZ2027", 0, None, None),
    (7, "AAZ2027", 1, 200, "<html><body>Maintenance</body></html>"),
    (8, "ABH2027", 0, 200, f"{HEADER},Open Interest\n2026-13-02,1,2,0.5,,,1.5,0,3\n"),
    (9, "ABM2027", 0, 200, f"{HEADER},Open Interest\n2026-01-02,1,x,0.5,,,1.5,0,3\n"),
    (10, "ABU2027", 0, 200, f"{HEADER},Open Interest\n2026-01-02,1,2,0.5,,,1.5,0\n"),
    (11, "ABZ2027", 0, 404, '{"error":{"code":"NOT_FOUND"}}'),
    (12, "ACH2027", 0, 200, f"{HEADER},Open Interest\n"),
    (13, "ACM2027", 0, 200, f"{HEADER},Open Interest\n\n2026-01-02,1,2,0.5,,,1.5,0,3\n"),
    (14, "ACM2027", 0, 200, f"{HEADER},Open Interest\n2026-01-03,1,2,0.5,,,1.5,0,3\n"),
]


@pytest.fixture(scope="module")
def made_up(spark):
    rows = [(f, c, T0 + dt.timedelta(seconds=s), st, "text/csv", b) for f, c, s, st, b in BODIES]
    return rows, spark.createDataFrame(rows, DOWNLOADS)


def test_reasons_match_brute_force(made_up):
    rows, df = made_up
    got = {r.fetch_id: r.reason for r in V.download_verdicts(df).collect()}
    assert got == {r[0]: brute_reason(r[3], r[5]) for r in rows}
    assert got[4] == "malformed" and got[5] == "http_error" and got[6] == "no_response"
    assert got[7] == "not_csv" and got[12] is None and got[13] == "malformed"


def test_bars_match_brute_force(made_up):
    rows, df = made_up
    got = sorted(map(key, V.read_contract_bars(df).collect()))
    assert got == sorted(map(key, brute_bars(rows)))
    codes = {r[0] for r in got}
    assert "AAU2027" not in codes  # only a cut-off body and an error
    assert [r for r in got if r[0] == "AAH2027"][0][-1] == 2  # the later request wins


def test_quarantine_lists_only_bad(made_up):
    rows, df = made_up
    q = {r.fetch_id for r in V.quarantine_downloads(df).collect()}
    assert q == {r[0] for r in rows if brute_reason(r[3], r[5]) is not None}


def test_sf001_downloads_match_brute_force(spark, sf001):
    path = os.path.join(sf001, "downloads.parquet")
    pdf = pd.read_parquet(path)
    rows = [(int(r.fetch_id), r.code, r.requested_at.to_pydatetime(),
             None if pd.isna(r.http_status) else int(r.http_status), r.content_type,
             None if r.body is None else r.body) for r in pdf.itertuples(index=False)]
    df = spark.read.schema(DOWNLOADS).parquet(path)
    got = sorted(map(key, V.read_contract_bars(df).collect()))
    assert got == sorted(map(key, brute_bars(rows)))


def random_body(rng):
    """A vendor-like body with random damage; made up for the test."""
    oi = rng.random() < 0.7
    header = HEADER + (",Open Interest" if oi else "")
    nl = "\r\n" if rng.random() < 0.3 else "\n"
    lines = [header]
    day = dt.date(2026, 1, 1)
    for _ in range(rng.randint(0, 6)):
        day += dt.timedelta(days=rng.randint(1, 3))
        vals = [rng.choice(["", "NaN", str(rng.randint(1, 99)), f"{rng.random() * 100:.2f}"]) for _ in range(8 if oi else 7)]
        lines.append(",".join([day.isoformat(), *vals]))
    body = nl.join(lines) + nl
    damage = rng.random()
    if damage < 0.1:
        body = body[:-rng.randint(1, 5)]
    elif damage < 0.2 and len(lines) > 1:
        body = body.replace(",", ",,", 1) if rng.random() < 0.5 else body.replace("2026-", "2026-1", 1)
    elif damage < 0.3:
        body = body.replace(".", "x", 1)
    elif damage < 0.35:
        body = "<html>down</html>"
    return body


def test_random_bodies_match_brute_force(spark):
    import random

    rng = random.Random(7)
    rows = []
    for k in range(300):
        status = rng.choice([200] * 8 + [404, 429, None])
        body = None if status is None else random_body(rng)
        rows.append((k, f"Z{rng.choice('FGHJ')}2027", T0 + dt.timedelta(seconds=rng.randint(0, 50)), status,
                     "text/csv", body))
    df = spark.createDataFrame(rows, DOWNLOADS)
    got = {r.fetch_id: r.reason for r in V.download_verdicts(df).collect()}
    assert got == {r[0]: brute_reason(r[3], r[5]) for r in rows}
    assert sorted(map(key, V.read_contract_bars(df).collect())) == sorted(map(key, brute_bars(rows)))
