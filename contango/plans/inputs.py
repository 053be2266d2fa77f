"""The input tables of one data folder and the frames derived from them, built lazily once."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contango.functions.codes import root_of
from contango.operators import bars as B
from contango.operators import catalog as C
from contango.operators.splice import Splice
from contango.schemas import MEASURE_COLUMNS, ROLL_RULES
from contango.session import cut_lineage
from contango.sources import tables as T
from contango.sources import vendor_csv as V


# The day the stored refresh run is dated by, unless a job is given another.
RUN_DATE = dt.date(2027, 1, 5)


class Inputs:
    """Tables stored as `<data_dir>/<name>.parquet`, with the shared derived frames.

    `bars` is the normalised current history, left lazy so that narrow jobs
    (one contract, one column) keep their filters and projections at the scan.
    `splice_bars` is the same table as a splice reads it from several branches
    (contract summaries, crossovers, stitching, roll legs): it is written once
    as Parquet under the shared folder and read back, whatever its size, and so
    are the series that several panels read.

    With `symbol`, only that instrument, its catalog rows and its contracts are
    read; the filter on the start of the code reaches the scan. `downloads`
    names the table of responses to load from.
    """

    def __init__(self, spark: SparkSession, data_dir: str, symbol: str | None = None, downloads: str = "downloads"):
        self.spark = spark
        self.data_dir = data_dir
        self.symbol = symbol
        self.downloads_name = downloads
        self._splices: dict[tuple[str, ...], Splice] = {}

    def _of_symbol(self, df: DataFrame) -> DataFrame:
        if self.symbol is None:
            return df
        return df.where(F.col("code").startswith(self.symbol) & (root_of("code") == self.symbol))

    def path(self, name: str) -> str:
        return T.table_path(self.data_dir, name)

    @cached_property
    def instruments(self) -> DataFrame:
        table = T.read_instruments(self.spark, self.path("instruments"))
        return table if self.symbol is None else table.where(F.col("symbol") == self.symbol)

    @cached_property
    def catalog_table(self) -> DataFrame:
        return self._of_symbol(T.read_catalog_table(self.spark, self.path("contract_catalog")))

    @cached_property
    def catalog(self) -> DataFrame:
        return self.catalog_table.select("code", "to_date")

    @cached_property
    def daily_bars(self) -> DataFrame:
        return self._of_symbol(T.read_daily_bars(self.spark, self.path("daily_bars")))

    @cached_property
    def downloads(self) -> DataFrame:
        return T.read_downloads(self.spark, self.path(self.downloads_name))

    @cached_property
    def responses(self) -> V.Responses:
        """The downloads, split and checked once for all steps of a job."""
        return V.read_responses(self.downloads)

    @cached_property
    def current(self) -> DataFrame:
        return B.current_bars(self.daily_bars)

    @cached_property
    def bars(self) -> DataFrame:
        return B.normalize_bars(self.current)

    @cached_property
    def splice_bars(self) -> DataFrame:
        return cut_lineage(self.bars)

    @cached_property
    def spec(self) -> DataFrame:
        return C.chain_spec(self.instruments, self.catalog)

    @cached_property
    def chain(self) -> DataFrame:
        return C.contract_chain(self.spec)

    def splice(self, rules=ROLL_RULES) -> Splice:
        key = tuple(rules)
        if key not in self._splices:
            self._splices[key] = Splice(self.splice_bars, self.chain, key)
        return self._splices[key]

    @cached_property
    def report_series(self) -> DataFrame:
        """The report's series: open-interest roll, unadjusted; key `symbol`."""
        s = self.splice(("open_interest",)).continuous(False)
        return cut_lineage(s.select("symbol", "trade_date", "code", *MEASURE_COLUMNS))

    @cached_property
    def variants(self) -> DataFrame:
        return self.splice().variants(keep=True)

    def as_of(self, value=None) -> dt.date:
        if value is None:
            return RUN_DATE
        return dt.date.fromisoformat(value) if isinstance(value, str) else value
