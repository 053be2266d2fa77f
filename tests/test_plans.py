"""Physical plans stay JVM-side, never pair every row, and read only the columns they use."""

import datetime as dt

import pytest

from contango.operators.splice import Splice
from contango.plans import queries as Q
from tests.builders import bars_frame, chain_frame

PIPELINES = ["roll_variants", "chart_package", "splice_diagnostics", "open_interest_crossovers",
             "read_contract_bars", "current_bars", "select_contracts", "period_bars_all_variants"]


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PIPELINES)
def test_plan_shape(spark, sf001, name):
    plan = executed_plan(getattr(Q, name)(spark, sf001))
    for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
                "SinglePartition"):
        assert bad not in plan, bad


def test_history_filter_reaches_scan(spark, sf001):
    spark.catalog.clearCache()  # a persisted splice input would otherwise serve the query
    df = Q.contract_history(spark, sf001, "ZRZ2026")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("EqualTo(code,ZRZ2026)") == 2  # both the latest-load lookup and the bars scan


def test_catalog_scan_is_pruned(spark, sf001):
    plan = Q.read_catalog(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "description" not in plan.split("ReadSchema:")[1].split("\n")[0]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_bars_are_shuffled_by_contract_and_sorted(spark, sf001):
    """A table of all bars of a task would grow with the store; a sort spills. Only the latest loads are aggregated."""
    plan = plan_of(Q.current_bars(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 2 and plan.count("Aggregate(") == 2 and "SortMergeJoin" not in plan


def test_store_loads_shuffle_the_bars_once(spark, sf001):
    """What is shuffled after the sort has one row per load."""
    plan = plan_of(Q.store_loads(spark, sf001))
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_constant_maturity_gathers_a_day_before_it_aggregates(spark, sf001):
    plan = plan_of(Q.constant_maturity(spark, sf001))
    assert plan.rindex("partial_max_by") < plan.index("REPARTITION_BY_COL")


def test_series_are_stored_once_for_raw_and_adjusted_prices(spark):
    """Both come from a stored day and its adjustment. The chain is made up."""
    first, second = {dt.date(2018, 3, 1): 1, dt.date(2018, 3, 2): 2}, {dt.date(2018, 3, 2): 4, dt.date(2018, 6, 1): 5}
    splice = Splice(bars_frame(spark, "ES", [("ESH2018", first), ("ESM2018", second)]),
                    chain_frame(spark, "ES", ["ESH2018", "ESM2018"]), ("expiration",))
    kept = splice.variants(keep=True)
    plan = plan_of(kept)
    assert plan.count("FileScan") == 1 and "Generate explode" in plan and "Window" not in plan
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(map(tuple, splice.variants().collect()), key=str)
