"""Scheduled jobs over the sf0.01 tables: selections, refreshes and the report package."""

import datetime as dt
import math

from pyspark.sql import functions as F

from contango.plans import jobs as J
from contango.plans import queries as Q
from contango.plans.inputs import Inputs


def key(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


def test_full_load_keeps_only_selected(spark, sf001, tmp_path):
    out = J.full_history_load(Inputs(spark, sf001), str(tmp_path / "run"))
    selected = Q.select_contracts(spark, sf001).where("mode = 'full'").select("code")
    assert out.join(selected, "code", "left_anti").count() == 0
    assert out.groupBy("code", "trade_date").count().where("count > 1").count() == 0


def test_chart_package_shape(spark, sf001):
    pkg = Q.chart_package(spark, sf001).cache()
    per_panel = pkg.groupBy("symbol", "timeframe").agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"),
                                                       F.max("x").alias("hi")).collect()
    assert all(r.n <= 80 and r.lo == 0 and r.hi == r.n - 1 for r in per_panel)
    assert {r.timeframe for r in per_panel} == {"daily", "weekly", "monthly"}
    inst = {r.symbol: r.ordinal for r in Inputs(spark, sf001).instruments.collect()}
    assert all(inst[r.symbol] == r.page for r in pkg.select("symbol", "page").distinct().collect())
    title = pkg.where("timeframe = 'daily'").select("title").first().title
    assert title.count("\n") == 2 and title.endswith("\nRoll: open_interest")
    assert pkg.where("is_tick").where("x % 11 != 0").count() == 0
    pkg.unpersist()


def test_symbols_do_not_affect_each_other(spark, sf001):
    inp = Inputs(spark, sf001)
    full = inp.splice(("open_interest",)).continuous(True)
    one = inp.splice(("open_interest",)).__class__(
        inp.bars.where("symbol = 'AA'"), inp.chain.where("symbol = 'AA'"), ("open_interest",)).continuous(True)
    assert sorted(map(key, one.collect())) == sorted(map(key, full.where("symbol = 'AA'").collect()))


def test_adjustment_laws(spark, sf001):
    v = Q.roll_variants(spark, sf001)
    raw = v.where("NOT backadjusted").alias("r")
    adj = v.where("backadjusted").alias("a")
    j = raw.join(adj, ["symbol", "roll_rule", "trade_date"])
    bad = j.where(
        (F.col("r.code") != F.col("a.code"))
        | ~F.col("r.volume").eqNullSafe(F.col("a.volume"))
        | (F.abs((F.col("r.high") - F.col("r.low")) - (F.col("a.high") - F.col("a.low"))) > 1e-6))
    assert bad.count() == 0
    last = v.groupBy("symbol", "roll_rule", "backadjusted").agg(F.max_by("close", "trade_date").alias("c"))
    pivot = last.groupBy("symbol", "roll_rule").agg(F.collect_set("c").alias("cs"))
    assert pivot.where(F.size("cs") > 1).count() == 0


def test_store_loads_accounts_for_current_rows(spark, sf001):
    loads = Q.store_loads(spark, sf001)
    total = loads.agg(F.sum("current_rows")).first()[0]
    assert total == Q.current_bars(spark, sf001).count()
    assert loads.where("loads > 1").count() > 0


def test_selections_need_no_downloads(spark, sf001, tmp_path):
    for name in ("instruments", "contract_catalog"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf001}/{name}.parquet")
    assert Q.count_contracts(spark, str(tmp_path)).collect() == Q.count_contracts(spark, sf001).collect()


def test_second_load_keeps_what_it_does_not_refresh(spark, sf001):
    rows = Q.successive_updates(spark, sf001)
    days = {r.code: (r.written_on, r.last) for r in rows.groupBy("code").agg(
        F.max("written_on").alias("written_on"), F.max("trade_date").alias("last")).collect()}
    assert rows.groupBy("code").agg(F.count_distinct("written_on").alias("n")).where("n > 1").count() == 0
    first = {r.code: r.last for r in Q.update_load(spark, sf001).groupBy("code").agg(
        F.max("trade_date").alias("last")).collect()}
    second = dt.date(2027, 1, 6)
    assert {w for w, _ in days.values()} == {None, dt.date(2027, 1, 5), second}
    assert all(last == first[code] for code, (written, last) in days.items() if written != second)


def test_front_contracts_laws(spark, sf001):
    fronts = Q.front_contracts(spark, sf001).collect()
    assert len(fronts) == Q.splice_diagnostics(spark, sf001).count()
    assert all(f.entry_date <= f.as_of and f.front_rows >= 1 for f in fronts)


def test_each_response_is_read_once_per_load(spark, sf001, tmp_path):
    """Rows of the downloads that reach the parser during a load, counted as they pass."""
    inp, seen = Inputs(spark, sf001), spark.sparkContext.accumulator(0)
    stored = inp.downloads

    def count(frames):
        for frame in frames:
            seen.add(len(frame))
            yield frame

    inp.downloads = stored.mapInPandas(count, stored.schema)
    J.update_load(inp, str(tmp_path / "run")).collect()
    assert seen.value == stored.count()
