"""Explicit schemas of the input tables and of the stored bar layout."""

from pyspark.sql import types as T

INSTRUMENTS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("hold_cycle", T.StringType()),
    T.StructField("priced_cycle", T.StringType()),
    T.StructField("listed_months", T.StringType()),
    T.StructField("start_year", T.IntegerType()),
    T.StructField("ordinal", T.IntegerType()),
])

CATALOG = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("refreshed_at", T.TimestampNTZType()),
    T.StructField("from_date", T.DateType()),
    T.StructField("to_date", T.DateType()),
])

# The measures of a vendor file, in file order after the date.
RAW_MEASURES = ["open", "high", "low", "last", "change", "settle", "volume", "open_interest"]

RAW_BARS = T.StructType(
    [T.StructField("code", T.StringType()), T.StructField("trade_date", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in RAW_MEASURES]
)

DAILY_BARS = T.StructType(RAW_BARS.fields + [T.StructField("loaded_at", T.TimestampNTZType())])

DOWNLOADS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("code", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
])

# Stored contract bars: the raw layout plus the two partition columns.
STORE = T.StructType(
    [f for f in RAW_BARS.fields if f.name != "code"]
    + [T.StructField("symbol", T.StringType()), T.StructField("code", T.StringType())]
)

RAW_COLUMNS = [f.name for f in RAW_BARS.fields]

# Normalised contract bars, the input of every splice operator.
BAR_COLUMNS = ["symbol", "code", "month_code", "year", "trade_date",
               "open", "high", "low", "close", "volume", "open_interest"]

PRICE_COLUMNS = ["open", "high", "low", "close"]
MEASURE_COLUMNS = PRICE_COLUMNS + ["volume", "open_interest"]

# Month letters of futures contracts, January to December.
MONTH_LETTERS = "FGHJKMNQUVXZ"

# Roll rules in report order.
ROLL_RULES = ("expiration", "open_interest", "exp_month")
