"""Every job of the library as a function of (spark, data_dir).

`data_dir` holds the input tables as `<name>.parquet`. Functions that write
tables write under a new folder below the cluster's shared folder
(`spark.checkpoint.dir`) and return what they wrote, read back. The as-of
date defaults to the day of the refresh run whose responses are in the folder.
"""

from __future__ import annotations

import datetime as dt
import inspect

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contango import schemas
from contango.functions import codes as FC
from contango.functions import labels as FL
from contango.operators import bars as B
from contango.operators import catalog as C
from contango.operators import curve as CV
from contango.operators import outlook as O
from contango.operators import report as RP
from contango.operators import rolls as R
from contango.operators import splice as SP
from contango.operators import timeseries as TS
from contango.plans import jobs as J
from contango.plans.inputs import RUN_DATE, Inputs
from contango.schemas import MEASURE_COLUMNS
from contango.session import run_dir
from contango.sources import vendor_csv as V
from contango.streaming import ingest as ST

# First days of the quarters from July 2024 to January 2027.
QUARTERS = [dt.date(2024 + (6 + 3 * i) // 12, (6 + 3 * i) % 12 + 1, 1) for i in range(11)]

VARIANT_KEY = ["symbol", "roll_rule", "backadjusted"]


# Sources and catalog -------------------------------------------------------------------------

def read_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The instrument list, read with an explicit schema; ordinal is the report page."""
    return Inputs(spark, data_dir).instruments


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog code and last data date."""
    return Inputs(spark, data_dir).catalog


def contracts_with_prefix(spark: SparkSession, data_dir: str, prefix: str = "A") -> DataFrame:
    """Catalog codes starting with `prefix` (no length test)."""
    return C.contracts_with_prefix(Inputs(spark, data_dir).catalog, prefix)


def active_contracts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Catalog codes with data in the 91 days before the as-of date."""
    inp = Inputs(spark, data_dir)
    return C.active_contracts(inp.catalog, inp.as_of(as_of))


def select_contracts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Contracts a full load and an update load fetch, keyed by (mode, code)."""
    inp = Inputs(spark, data_dir)
    return C.select_contracts_both(inp.catalog, inp.instruments, inp.as_of(as_of))


def count_contracts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Number of contracts per load mode."""
    return C.count_contracts(select_contracts(spark, data_dir, as_of))


def fetch_manifest(spark: SparkSession, data_dir: str, as_of=None, base_url: str = J.VENDOR_BASE_URL) -> DataFrame:
    """Source address and storage key of each contract an update load fetches."""
    inp = Inputs(spark, data_dir)
    selected = C.select_contracts(inp.catalog, inp.instruments, update=True, as_of=inp.as_of(as_of))
    return FC.fetch_manifest(selected, base_url)


def first_n_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first catalog rows by code."""
    return C.first_n_rows(Inputs(spark, data_dir).catalog_table, "code", n)


def parse_contract_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog code split into symbol, month letter and year (NULL for other shapes)."""
    return FC.parse_contract_codes(Inputs(spark, data_dir).catalog.select("code"))


def catalog_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked catalog rows without a last data date, written to a quarantine table."""
    inp = Inputs(spark, data_dir)
    return J.quarantined(C.catalog_quarantine(inp.catalog, inp.instruments),
                         f"{run_dir(spark, 'catalog_quarantine')}/quarantine/catalog")


def chain_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: name, priced cycle, first and last chain year."""
    return Inputs(spark, data_dir).spec


def contract_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every chain contract of every symbol in delivery order."""
    return Inputs(spark, data_dir).chain


def format_contract_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract codes composed from symbol, month letter and year for every chain position."""
    chain = Inputs(spark, data_dir).chain.select("symbol", "month_code", "year")
    return FC.format_contract_codes(chain)


# Bars -------------------------------------------------------------------------------------

def current_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contract's current history: its latest load, repeats removed."""
    return Inputs(spark, data_dir).current


def normalize_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed contract bars with symbol, month, year and one close price."""
    return Inputs(spark, data_dir).bars


def contract_history(spark: SparkSession, data_dir: str, code: str = "ZRZ2026") -> DataFrame:
    """One contract's normalised bars."""
    return B.contract_history(Inputs(spark, data_dir).bars, code)


def store_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored contract: loads, latest load, current rows, dates dropped by later loads, repeated rows."""
    return B.store_loads(Inputs(spark, data_dir).daily_bars)


def contract_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contract: first and last bar, bar count, bars with open interest and with a close."""
    return B.contract_lifetimes(Inputs(spark, data_dir).bars)


def date_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Axis and title labels of every trading date."""
    dates = Inputs(spark, data_dir).bars.select("trade_date").distinct()
    return FL.date_labels(dates)


def missing_chain_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain contracts without bars, and whether the catalog lists them."""
    inp = Inputs(spark, data_dir)
    have = inp.bars.select("code").distinct()
    listed = inp.catalog.select("code", F.lit(True).alias("in_catalog"))
    missing = inp.chain.join(have, "code", "left_anti")
    return missing.join(listed, "code", "left").select(
        "symbol", "seq", "code", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"))


# Downloads --------------------------------------------------------------------------------

def read_contract_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars of each contract's newest valid download."""
    return V.read_contract_bars(Inputs(spark, data_dir).downloads)


def quarantine_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downloads that cannot be used, with the reason, written to a quarantine table."""
    return J.quarantined(V.quarantine_downloads(Inputs(spark, data_dir).downloads),
                         f"{run_dir(spark, 'quarantine_downloads')}/quarantine/downloads")


def resume_refresh(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Selected contracts still lacking a valid download."""
    inp = Inputs(spark, data_dir)
    selected = C.select_contracts(inp.catalog, inp.instruments, update=True, as_of=inp.as_of(as_of))
    return V.resume_refresh(selected, inp.downloads)


def store_gaps(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """History that the vendor has and the store lacks, as runs of missing sessions per contract."""
    inp = Inputs(spark, data_dir)
    return C.store_gaps(inp.splice_bars, inp.instruments, inp.catalog_table, inp.as_of(as_of))


# Storage and scheduled jobs ----------------------------------------------------------------


def full_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load without update: every tracked contract from its newest valid file or stored history."""
    return J.full_history_load(Inputs(spark, data_dir), run_dir(spark, "full_load"))


def update_load(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Scheduled load: refresh active contracts from the run's downloads."""
    return J.update_load(Inputs(spark, data_dir), run_dir(spark, "update_load"), as_of)


def successive_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store after the scheduled loads of two days, the second continuing from the first one's store."""
    root = run_dir(spark, "successive_updates")
    J.update_load(Inputs(spark, data_dir), root, RUN_DATE)
    store = J.update_load(Inputs(spark, data_dir, downloads="next_downloads"), root, RUN_DATE + dt.timedelta(days=1))
    return J.with_written_on(store, root)


def changed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved series after the loads of two days, each splicing again only the instruments whose bars it changed."""
    root = run_dir(spark, "changed_series")
    J.update_series(Inputs(spark, data_dir), root, RUN_DATE)
    return J.update_series(Inputs(spark, data_dir, downloads="next_downloads"), root, RUN_DATE + dt.timedelta(days=1))


def daily_email_update(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Scheduled run: refresh, rebuild the daily report from the refreshed store, save it by run date."""
    return J.daily_email_update(Inputs(spark, data_dir), run_dir(spark, "daily_update"), as_of)


def combined_report(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """The daily report saved under its run date."""
    return J.combined_report(Inputs(spark, data_dir), run_dir(spark, "report"), run_date)


def stream_download_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses ingested as a stream: each contract's newest valid file as bars."""
    return ST.stream_download_ingest(spark, data_dir, run_dir(spark, "ingest"), glob="downloads.parquet")


# Rolls and splice -------------------------------------------------------------------------

def open_interest_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which the next chain contract has strictly more open interest."""
    return Inputs(spark, data_dir).splice(("open_interest",)).crossovers


def roll_dates_expiration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll dates under the expiration rule, before the stop rule."""
    return R.roll_dates_expiration(Inputs(spark, data_dir).splice(("expiration",)).contracts).drop("next_code")


def roll_dates_exp_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll dates under the expiration-month rule, before the stop rule."""
    return R.roll_dates_exp_month(Inputs(spark, data_dir).splice(("exp_month",)).contracts).drop("next_code")


def roll_dates_open_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll dates under the open-interest rule, before the stop rule."""
    return Inputs(spark, data_dir).splice(("open_interest",)).oi_rolls.drop("next_code")


def roll_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept rolls of every symbol and rule after the stop rule."""
    return Inputs(spark, data_dir).splice().schedule


def chain_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admitted contracts of every symbol and rule with their entry dates."""
    return Inputs(spark, data_dir).splice().segments


def stitch_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admitted contracts' bars from their entry dates, before de-duplication."""
    return Inputs(spark, data_dir).splice().stitched.drop("_roll_date")


def dedupe_latest_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bar per date of each series: the latest admitted contract trading that day."""
    return Inputs(spark, data_dir).splice().series


def roll_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry and exit bars of every effective roll."""
    return Inputs(spark, data_dir).splice().legs


def roll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price gap of every effective roll."""
    return Inputs(spark, data_dir).splice().gaps


def attach_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series date's roll gap."""
    sp = Inputs(spark, data_dir).splice()
    return SP.attach_gaps(sp.series, sp.gaps).select("symbol", "roll_rule", "trade_date", "code", "close", "gap")


def cumulative_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjustment amount of each series date."""
    return Inputs(spark, data_dir).splice().audit.select("symbol", "roll_rule", "trade_date", "gap", "adjustment")


def back_adjust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series prices shifted by their adjustment."""
    return SP.back_adjust(Inputs(spark, data_dir).splice().audit).select(
        "symbol", "roll_rule", "trade_date", "code", *MEASURE_COLUMNS)


def continuous_futures(spark: SparkSession, data_dir: str, roll_rule: str = "open_interest",
                       backadjusted: bool = True) -> DataFrame:
    """The continuous series of every symbol for one rule."""
    return Inputs(spark, data_dir).splice((roll_rule,)).continuous(backadjusted)


def continuous_futures_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted series of all rules with gap and adjustment kept."""
    audit = Inputs(spark, data_dir).splice().audit
    return SP.back_adjust(audit).select(
        "symbol", "roll_rule", F.lit(True).alias("backadjusted"), "trade_date", "code", *MEASURE_COLUMNS,
        "gap", "adjustment")


def roll_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six series per symbol: every rule, raw and adjusted."""
    return Inputs(spark, data_dir).splice().variants()


def splice_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and rule: length, rolls, show-through rows, stop-rule cut and skipped contracts."""
    return Inputs(spark, data_dir).splice().diagnostics()


def series_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last bar date of every continuous series."""
    return RP.series_as_of(Inputs(spark, data_dir).variants, VARIANT_KEY)


def front_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and rule: the contract the series is on at its last date, its entry date and rows."""
    sp = Inputs(spark, data_dir).splice()
    return RP.front_contracts(sp.series, sp.segments)


def roll_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each roll that a crossover of open interest set has lasted."""
    sp = Inputs(spark, data_dir).splice(("open_interest",))
    return O.roll_stability(sp.bars, sp.contracts, sp.schedule, sp.oi_rolls)


def roll_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next expected roll of every symbol and rule."""
    sp = Inputs(spark, data_dir).splice()
    return O.roll_calendar(sp.bars, sp.contracts, sp.schedule, sp.segments, sp.crossovers)


def roll_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per effective roll with contracts, dates and gap."""
    sp = Inputs(spark, data_dir).splice()
    return RP.roll_report(sp.segments, sp.gaps)


# Time series and report ---------------------------------------------------------------------

def weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly bars of the report series, empty weeks included."""
    return TS.weekly_bars(Inputs(spark, data_dir).report_series, ["symbol"])


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly bars of the report series, empty months included."""
    return TS.monthly_bars(Inputs(spark, data_dir).report_series, ["symbol"])


def fill_empty_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The empty weekly and monthly periods resampling inserts."""
    series = Inputs(spark, data_dir).report_series
    parts = [TS.period_bars(series, ["symbol"], tf).where("is_empty")
             .select("symbol", F.lit(tf).alias("timeframe"), "period_end") for tf in TS.TIMEFRAMES]
    return parts[0].unionByName(parts[1])


def period_bars_all_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly and monthly bars of all six variants."""
    variants = Inputs(spark, data_dir).variants
    parts = [TS.period_bars(variants, VARIANT_KEY, tf).select(
        *VARIANT_KEY, F.lit(tf).alias("timeframe"), "period_end", *MEASURE_COLUMNS, "is_empty")
        for tf in TS.TIMEFRAMES]
    return parts[0].unionByName(parts[1])


def ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """EMA of close over each symbol's report series."""
    series = Inputs(spark, data_dir).report_series
    return TS.ema(series, ["symbol"]).select("symbol", "trade_date", "close", "ema")


def ema_all_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """EMA of close over all six variants."""
    return TS.ema(Inputs(spark, data_dir).variants, VARIANT_KEY).select(*VARIANT_KEY, "trade_date", "close", "ema")


def last_n_bars(spark: SparkSession, data_dir: str, n: int = 80) -> DataFrame:
    """The latest rows of each report series."""
    return TS.last_n_bars(Inputs(spark, data_dir).report_series, ["symbol"], n).select(
        "symbol", "trade_date", "code", *MEASURE_COLUMNS)


def index_bars(spark: SparkSession, data_dir: str, n: int = 80) -> DataFrame:
    """Kept bars numbered from 0 with every eleventh an axis tick."""
    kept = TS.last_n_bars(Inputs(spark, data_dir).report_series, ["symbol"], n)
    return TS.index_bars(kept, ["symbol"]).select("symbol", "x", "trade_date", "close", "is_tick")


def candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direction and body of each candle of the report series."""
    return FL.candles(Inputs(spark, data_dir).report_series).select(
        "symbol", "trade_date", "is_up", "body_low", "body_high")


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instrument the newest report bar with its EMA."""
    inp = Inputs(spark, data_dir)
    return RP.latest_snapshot(TS.ema(inp.report_series, ["symbol"]), inp.instruments)


def trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which way every instrument trends on its daily, weekly and monthly chart, and since when."""
    inp = Inputs(spark, data_dir)
    return O.trend_summary(inp.report_series, inp.instruments)


def chart_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily report titles and the six variant titles per symbol."""
    inp = Inputs(spark, data_dir)
    variant_keys = RP.series_as_of(inp.variants, VARIANT_KEY)
    report_as_of = variant_keys.where("roll_rule = 'open_interest' and not backadjusted").select("symbol", "as_of")
    return RP.chart_titles(inp.spec, report_as_of, variant_keys)


def chart_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, weekly and monthly panels of each report series."""
    return RP.chart_panels(Inputs(spark, data_dir).report_series, ["symbol"])


def chart_package(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily report of every instrument, titled, in list order."""
    inp = Inputs(spark, data_dir)
    return RP.chart_package(inp.report_series, inp.instruments, inp.spec)


def forward_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every instrument's contracts in delivery order on every trading day, with their spread to the nearest."""
    inp = Inputs(spark, data_dir)
    return CV.forward_curve(inp.bars, inp.instruments)


def constant_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price of every instrument 30, 90, 180 and 360 days from delivery, on every trading day."""
    inp = Inputs(spark, data_dir)
    return CV.constant_maturity(inp.bars, inp.instruments)


def trend_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What following the trend on each chart would have earned, per instrument, roll rule and timeframe."""
    return O.trend_backtest(Inputs(spark, data_dir).variants.where("backadjusted"))


def market_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike the daily returns of each two instruments are."""
    return O.market_correlations(Inputs(spark, data_dir).splice(("open_interest",)).audit)


def report_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is new in the second of two daily reports: turned trends, rolled contracts, charts without new data."""
    root, found = run_dir(spark, "report_digest"), []
    for table, day in (("downloads", RUN_DATE), ("next_downloads", RUN_DATE + dt.timedelta(days=1))):
        inp = Inputs(spark, data_dir, downloads=table)
        found.append(J.headlines(inp, J.update_load(inp, root, day), root, day))
    return RP.report_digest(*found, inp.instruments)


__all__ = sorted(name for name, value in list(globals().items())
                 if inspect.isfunction(value) and value.__module__ == __name__)
