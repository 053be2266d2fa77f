"""Scheduled jobs: full and update loads of the contract store, and the daily report.

Each job writes under an output root:

    <root>/reference/{instruments,contract_catalog}   dimension snapshots
    <root>/quarantine/{downloads,catalog}/run=..      rows a run set aside
    <root>/refreshed/written_on=..                    contracts a run replaced
    <root>/manifest                                   what a fetcher must request
    <root>/store/symbol=../code=../                   contract bars
    <root>/store_start                                bars of contracts that no update has replaced yet
    <root>/store_complete                             there once the first load has written all of them
    <root>/series, <root>/series_inputs               saved series and digests of their bars
    <root>/headlines/                                 trends and newest bars of each report
    <root>/reports/run_date=../                       chart packages
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contango import schemas
from contango.functions.codes import fetch_manifest
from contango.operators import bars as B
from contango.operators import catalog as C
from contango.operators import outlook as O
from contango.operators import report as RP
from contango.operators import timeseries as TS
from contango.operators.splice import Splice
from contango.plans.inputs import Inputs
from contango.plans.saved_series import SavedSeries
from contango.session import cut_lineage, path_exists
from contango.sources import store as S
from contango.sources import vendor_csv as V
from contango.sources.tables import read_exported_files

# Base address of the vendor's dataset API used in fetch manifests.
VENDOR_BASE_URL = "https://vendor.example/api/v3/datasets"


def publish_and_quarantine(inp: Inputs, root: str, run: str = "full") -> None:
    """Writes the dimension snapshots and the quarantined downloads and catalog rows."""
    S.publish_reference_tables(inp.instruments, inp.catalog_table, f"{root}/reference")
    V.quarantine(inp.responses.verdicts).write.mode("overwrite").parquet(f"{root}/quarantine/downloads/run={run}")
    C.catalog_quarantine(inp.catalog, inp.instruments).write.mode("overwrite").parquet(
        f"{root}/quarantine/catalog/run={run}")


def start_store(inp: Inputs, bars: DataFrame, root: str, write=S.start_store) -> None:
    """Writes all contracts of `bars` by `write`, then a mark that tells later loads to continue from them.

    Without the mark, a load that stopped half-way starts over.
    """
    write(bars, f"{root}/store")
    inp.spark.range(1).write.mode("overwrite").parquet(f"{root}/store_complete")


def update_load(inp: Inputs, root: str, as_of=None) -> DataFrame:
    """Refreshes contracts active in the lookback window from the run's downloads; returns the store.

    A store that exists under `root` is continued; otherwise it starts as the
    current history of every stored contract. Each selected contract with
    a valid download is replaced as a whole and all others keep their rows; a
    rerun rewrites the same partitions with the same rows.
    """
    as_of = inp.as_of(as_of)
    publish_and_quarantine(inp, root, str(as_of))
    selected = C.select_contracts(inp.catalog, inp.instruments, update=True, as_of=as_of)
    fetch_manifest(selected, VENDOR_BASE_URL).write.mode("overwrite").parquet(f"{root}/manifest")
    store_root = f"{root}/store"
    if not path_exists(inp.spark, f"{root}/store_complete"):
        start_store(inp, inp.current, root)
    incoming, valid = inp.responses.refresh()
    replaced = S.write_table(valid.join(selected.select("code"), "code", "left_semi"),
                             f"{root}/refreshed/written_on={as_of}")
    return S.apply_refresh(inp.spark, store_root, incoming, selected, replaced).select(*schemas.RAW_COLUMNS)


def update_series(inp: Inputs, root: str, as_of=None) -> DataFrame:
    """An update load, then the saved series of the instruments whose bars it changed; returns all saved series."""
    as_of = inp.as_of(as_of)
    saved = SavedSeries(inp, root)
    if not path_exists(inp.spark, f"{root}/store_complete"):
        start_store(inp, inp.current, root)
    saved.start()
    update_load(inp, root, as_of)
    replaced = inp.spark.read.schema("code string").parquet(f"{root}/refreshed/written_on={as_of}")
    return saved.update(replaced, as_of)


def with_written_on(store: DataFrame, root: str) -> DataFrame:
    """Adds `written_on`, the date of the last run under `root` that replaced the contract; null if none did."""
    runs = store.sparkSession.read.schema("code string, written_on date").parquet(f"{root}/refreshed")
    return store.join(runs.groupBy("code").agg(F.max("written_on").alias("written_on")), "code", "left")


def full_history_load(inp: Inputs, root: str) -> DataFrame:
    """Loads every tracked contract: its newest valid download, else its stored history."""
    publish_and_quarantine(inp, root)
    selected = C.select_contracts(inp.catalog, inp.instruments, update=False)
    fetch_manifest(selected, VENDOR_BASE_URL).write.mode("overwrite").parquet(f"{root}/manifest")
    incoming, valid = inp.responses.refresh()
    incoming = incoming.join(selected.select("code"), "code", "left_semi")
    stored = (inp.current.join(selected.select("code"), "code", "left_semi")
              .join(valid, "code", "left_anti"))
    rows = incoming.select(*schemas.RAW_COLUMNS).unionByName(stored.select(*schemas.RAW_COLUMNS))
    start_store(inp, rows, root, S.write_contract_bars)
    return S.read_store(inp.spark, f"{root}/store").select(*schemas.RAW_COLUMNS)


def series_from_files(inp: Inputs, path: str) -> DataFrame:
    """All six series of every symbol, spliced from a tree of exported contract files alone."""
    bars = cut_lineage(B.normalize_bars(read_exported_files(inp.spark, path)))
    return Splice(bars, inp.chain).variants()


def report_package(inp: Inputs, bars: DataFrame) -> DataFrame:
    """The daily chart package built from normalised bars."""
    series = Splice(bars, inp.chain, ("open_interest",)).continuous(False)
    return RP.chart_package(series.select("symbol", "trade_date", "code", *schemas.MEASURE_COLUMNS),
                            inp.instruments, inp.spec)


def headlines(inp: Inputs, store: DataFrame, root: str, run_date) -> tuple[DataFrame, DataFrame]:
    """Trends and newest bars of the report on `store`, saved by run date for comparison with later ones."""
    splice = Splice(cut_lineage(B.normalize_bars(store)), inp.chain, ("open_interest",))
    series = cut_lineage(splice.continuous(False).select("symbol", "trade_date", "code", *schemas.MEASURE_COLUMNS))
    tables = {"trends": O.trend_summary(series, inp.instruments),
              "newest": RP.latest_snapshot(TS.ema(series, ["symbol"]), inp.instruments)}
    trends, newest = (S.write_table(df, f"{root}/headlines/{name}/run_date={run_date}") for name, df in tables.items())
    return trends, newest


def combined_report(inp: Inputs, root: str, run_date=None) -> DataFrame:
    """The daily package saved under its run date; a rerun replaces only that date."""
    run_date = inp.as_of(run_date)
    package = report_package(inp, inp.splice_bars)
    return S.write_chart_package(package, f"{root}/reports", run_date)


def daily_email_update(inp: Inputs, root: str, as_of=None) -> DataFrame:
    """Refresh active contracts, rebuild the package from the refreshed store, save it by run date."""
    as_of = inp.as_of(as_of)
    store = update_load(inp, root, as_of)
    package = report_package(inp, cut_lineage(B.normalize_bars(store)))
    return S.write_chart_package(package, f"{root}/reports", as_of)


def quarantined(df: DataFrame, path: str) -> DataFrame:
    """Writes a quarantine table and returns it read back."""
    return S.write_table(df, path)


__all__ = ["update_load", "update_series", "full_history_load", "combined_report", "headlines", "daily_email_update", "quarantined",
           "publish_and_quarantine", "series_from_files", "with_written_on", "report_package", "VENDOR_BASE_URL"]
