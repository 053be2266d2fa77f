"""Readers of the input tables with explicit schemas.

Every reader takes a path; Parquet is the default, the vendor layouts
(instrument CSV, catalog CSV) are read with `format="csv"`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contango import schemas
from contango.sources.vendor_csv import read_contract_bars

# Header of the instrument CSV, mapped to our column names.
INSTRUMENT_CSV_COLUMNS = {
    "Futures Symbol": "symbol",
    "Exchange": "exchange",
    "Name": "name",
    "Hold Roll Cycle": "hold_cycle",
    "Priced Roll Cycle": "priced_cycle",
    "CME Months": "listed_months",
    "Start Year": "start_year",
}


def table_path(root: str, name: str) -> str:
    """Path of table `name` stored as `<root>/<name>.parquet`."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_instruments(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """The instrument list keyed by symbol, with `ordinal` as its page order.

    Names are kept exactly as stored. A CSV file in the vendor layout has no
    ordinal column; its row position becomes the ordinal. The list has one row
    per tracked instrument, so it is read by one task, where
    `monotonically_increasing_id` is exactly the 0-based row position.
    """
    if format == "parquet":
        return spark.read.schema(schemas.INSTRUMENTS).parquet(path)
    raw = spark.read.option("header", True).option("enforceSchema", False).csv(path)
    raw = raw.select([F.col(f"`{src}`").alias(dst) for src, dst in INSTRUMENT_CSV_COLUMNS.items()])
    return (
        raw.coalesce(1)
        .withColumn("ordinal", F.monotonically_increasing_id().cast("int"))
        .select(
            *[F.col(c).cast(schemas.INSTRUMENTS[c].dataType) for c in INSTRUMENT_CSV_COLUMNS.values()],
            "ordinal",
        )
    )


def read_catalog_table(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """The whole vendor catalog. CSV columns go by their names; descriptions hold line breaks, so it is read multi-line."""
    if format == "parquet":
        return spark.read.schema(schemas.CATALOG).parquet(path)
    raw = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    return raw.select(*[F.col(f"`{c.name}`").cast(c.dataType).alias(c.name) for c in schemas.CATALOG])


def read_catalog(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """The two catalog columns the jobs use: code and last data date (NULL stays NULL)."""
    return read_catalog_table(spark, path, format).select("code", "to_date")


def read_daily_bars(spark: SparkSession, path: str) -> DataFrame:
    """Stored daily bars with their load time."""
    return spark.read.schema(schemas.DAILY_BARS).parquet(path)


def read_downloads(spark: SparkSession, path: str) -> DataFrame:
    """Responses of a refresh run, one row per request."""
    return spark.read.schema(schemas.DOWNLOADS).parquet(path)


def read_vendor_files(spark: SparkSession, path: str, symbols=None) -> DataFrame:
    """Raw bars from a tree of per-contract vendor CSV files kept as `<path>/<symbol>/daily/<code>.csv`.

    With `symbols`, only those roots' folders are listed and read. A file is
    one contract's history and is checked and parsed like a downloaded one:
    columns are bound by position, and a file that is cut off or holds anything
    but dates and numbers gives no bars. The code is the file name.
    """
    folder = "*" if symbols is None else f"{{{','.join(symbols)}}}"
    return _bars_of_files(spark, f"{path.rstrip('/')}/{folder}/daily/*.csv", r"([^/]*)\.csv$")


def read_exported_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw bars from the files that `write_vendor_files` made, checked and parsed like downloaded ones."""
    return _bars_of_files(spark, f"{path.rstrip('/')}/symbol=*/code=*/*.csv", r"/code=([^/]*)/[^/]*$")


def _bars_of_files(spark: SparkSession, files: str, code: str) -> DataFrame:
    """The bars of one contract a file; the pattern `code` finds the contract in the file's path."""
    bodies = spark.read.text(files, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("fetch_id"),
        F.regexp_extract(F.col("_metadata.file_path"), code, 1).alias("code"),
        F.col("_metadata.file_modification_time").alias("requested_at"), F.lit(200).alias("http_status"),
        F.col("value").alias("body"))
    return read_contract_bars(bodies).drop("fetch_id")
