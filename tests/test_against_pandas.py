"""EMA and resampling compared with pandas on random series with gaps."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from contango.operators import timeseries as TS

SCHEMA = ("symbol string, trade_date date, open double, high double, low double, close double, volume double, "
          "open_interest double")


def random_series(seed: int, n: int, hole: tuple[int, int] | None = None) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    days = pd.bdate_range("1990-01-01", periods=n * 2)
    days = np.sort(rng.choice(days, size=n, replace=False))
    close = np.round(rng.normal(100, 5, n) * 4) / 4
    close[rng.random(n) < 0.05] = np.nan
    if hole:
        close[hole[0]:hole[1]] = np.nan
    opn = np.where(rng.random(n) < 0.2, np.nan, close + 0.25)
    return pd.DataFrame({
        "symbol": "T", "trade_date": pd.to_datetime(days).date, "open": opn, "high": close + 1,
        "low": close - 1, "close": close, "volume": np.where(rng.random(n) < 0.1, np.nan, rng.integers(0, 9, n) * 1.0),
        "open_interest": np.where(rng.random(n) < 0.1, np.nan, rng.integers(0, 99, n) * 1.0)})


def to_spark(spark, pdf):
    rows = [tuple(None if isinstance(v, float) and np.isnan(v) else v for v in r)
            for r in pdf.itertuples(index=False)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("seed,n,hole", [(1, 300, None), (2, 2500, (700, 1800)), (3, 60, (0, 30)),
                                         (4, 1300, (400, 800)), (5, 1700, (800, 1600)), (6, 1500, (399, 1200))])
def test_ema_matches_pandas(spark, seed, n, hole):
    pdf = random_series(seed, n, hole)
    want = pdf["close"].ewm(span=20, min_periods=20).mean().to_numpy()
    got = TS.ema(to_spark(spark, pdf), ["symbol"]).orderBy("trade_date").toPandas()["ema"].to_numpy(dtype=float)
    assert np.allclose(np.nan_to_num(got, nan=-1), np.nan_to_num(want, nan=-1), rtol=1e-12, atol=1e-12)


@pytest.mark.parametrize("timeframe,rule", [("weekly", "W"), ("monthly", "ME")])
def test_resample_matches_pandas(spark, timeframe, rule):
    pdf = random_series(4, 400)
    idx = pdf.set_index(pd.to_datetime(pdf["trade_date"]))
    want = idx.resample(rule).agg({"open": "first", "high": "max", "low": "min", "close": "last",
                                   "volume": "sum", "open_interest": "last"})
    got = TS.period_bars(to_spark(spark, pdf), ["symbol"], timeframe).orderBy("period_end").toPandas()
    assert [d for d in got["period_end"]] == [d.date() for d in want.index]
    for c in ["open", "high", "low", "close", "volume", "open_interest"]:
        assert np.allclose(got[c].to_numpy(dtype=float), want[c].to_numpy(dtype=float), equal_nan=True), c
    assert got["volume"].sum() == pytest.approx(np.nansum(pdf["volume"]))


def test_monthly_label_is_month_end(spark):
    pdf = random_series(5, 50)
    got = TS.monthly_bars(to_spark(spark, pdf), ["symbol"]).toPandas()
    assert all((d + dt.timedelta(days=1)).day == 1 for d in got["period_end"])
