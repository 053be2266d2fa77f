"""Vendor CSV responses to typed contract bars.

A response body is one contract's full history as CSV: a header line
(`Date,Open,High,Low,Last,Change,Settle,Volume` plus an open-interest column
whose name varies, or none), then one line per trading day. Bodies are
exploded into line rows inside the task that read them; every check and every
field is a plain column expression (whole-stage code generation, no Python).
A download's verdict is the partial aggregation of its line flags, so only
one small row per download crosses the shuffle. Fields are bound by position:
the ninth is open interest whatever its header says.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contango.schemas import RAW_MEASURES
from contango.session import cut_lineage

# The fixed start of a valid header; the ninth column's name varies.
HEADER_PREFIX = "Date,Open,High,Low,Last,Change,Settle,Volume"

# Quarantine reasons, in the order they are tested.
REASONS = ("no_response", "http_error", "not_csv", "malformed")

PARSED_COLUMNS = ["code", "trade_date", *RAW_MEASURES, "fetch_id"]

# Largest field count of a valid line: date, seven measures, open interest.
MAX_FIELDS = 9


# Decimal numbers as files hold them; a cast alone would also take forms such as `1d`.
NUMBER = r"^([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN)?\z"


def _field_ok(pos: int) -> Column:
    v = F.get(F.col("f"), pos)
    return v.isNull() | v.rlike(NUMBER)


def _line_ok() -> Column:
    date = F.get(F.col("f"), 0)
    ok = date.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z") & F.try_to_date(date, "yyyy-MM-dd").isNotNull()
    for pos in range(1, MAX_FIELDS):
        ok = ok & _field_ok(pos)
    return ok


def body_lines(downloads: DataFrame) -> DataFrame:
    """One row per line of every response, checked and typed.

    `ln` numbers the lines from 0, the header. The text after the last line end is
    the `tail`: empty when the body ends with a line end, a cut-off line
    otherwise. `ok` tells whether the line is as its place demands, and `nf` counts its
    fields. Empty fields become NULL and a literal NaN stays NaN; a line of
    eight fields has no open interest. A response without a usable body gives
    one row without a line number, so nothing else needs the responses again.
    """
    parts = F.split(F.when(F.col("http_status") == 200, F.col("body")), "\n", -1)
    lines = downloads.select("fetch_id", "code", "requested_at", "http_status", F.size(parts).alias("_n"),
                             F.posexplode_outer(parts).alias("ln", "raw"))
    fields = F.split(F.regexp_replace("raw", "\r\\z", ""), ",", -1)
    lines = lines.select("*", fields.alias("f"), F.size(fields).alias("nf"),
                         ((F.col("ln") > 0) & (F.col("ln") == F.col("_n") - 1)).alias("tail"))
    ok = (F.when(F.col("ln") == 0, F.startswith("raw", F.lit(HEADER_PREFIX)) & F.col("nf").isin(8, 9))
          .when(F.col("tail"), F.col("raw") == "").when(F.col("ln") > 0, _line_ok()))

    def number(pos: int) -> Column:
        v = F.get(F.col("f"), pos)
        return F.when(v != F.lit(""), v.try_cast("double"))

    return lines.select(
        "fetch_id", "code", "requested_at", "http_status", "ln", "tail", "nf", ok.alias("ok"),
        F.try_to_date(F.get(F.col("f"), 0), "yyyy-MM-dd").alias("trade_date"),
        *[number(i + 1).alias(m) for i, m in enumerate(RAW_MEASURES)])


def verdicts_of(lines: DataFrame) -> DataFrame:
    """Every response of `body_lines` with `reason` (NULL when its body is usable) and `nf`, its header's field count.

    Reasons, first that applies: no_response (no status), http_error (status
    not 200), not_csv (first line is not the expected header), malformed
    (wrong field count, bad date or number, or no final line end).
    """
    header, data = F.col("ln") == 0, (F.col("ln") > 0) & ~F.col("tail")
    v = lines.groupBy("fetch_id", "code", "requested_at", "http_status").agg(
        F.max(F.when(header, F.col("ok"))).alias("header_ok"),
        F.max(F.when(header, F.col("nf"))).alias("nf"),
        F.max(F.when(F.col("tail"), F.col("ok"))).alias("ends_ok"),
        F.min(F.when(data, F.col("nf"))).alias("min_nf"),
        F.max(F.when(data, F.col("nf"))).alias("max_nf"),
        F.min(F.when(data, F.coalesce("ok", F.lit(False)))).alias("lines_ok"),
    )
    same_width = (F.coalesce("min_nf", "nf") == F.col("nf")) & (F.coalesce("max_nf", "nf") == F.col("nf"))
    reason = (
        F.when(F.col("http_status").isNull(), F.lit("no_response"))
        .when(F.col("http_status") != 200, F.lit("http_error"))
        .when(~F.coalesce("header_ok", F.lit(False)), F.lit("not_csv"))
        .when(~F.coalesce("ends_ok", F.lit(False)) | ~same_width | ~F.coalesce("lines_ok", F.lit(True)),
              F.lit("malformed"))
    )
    return v.select("fetch_id", "code", "requested_at", "http_status", reason.alias("reason"), "nf")


def download_verdicts(downloads: DataFrame) -> DataFrame:
    """Every download with the reason why its body cannot be used, if any (see `verdicts_of`)."""
    return verdicts_of(body_lines(downloads))


def quarantine(verdicts: DataFrame) -> DataFrame:
    """The responses that cannot be used as bars, with the first reason that applies."""
    return verdicts.where(F.col("reason").isNotNull()).select("fetch_id", "code", "http_status", "reason")


def quarantine_downloads(downloads: DataFrame) -> DataFrame:
    """Downloads whose body cannot be used as bars, with the first reason that applies."""
    return quarantine(download_verdicts(downloads))


def latest_valid_downloads(verdicts: DataFrame) -> DataFrame:
    """Per code, the valid download with the latest request (ties: greater fetch_id): code, fetch_id, requested_at."""
    valid = verdicts.where(F.col("reason").isNull())
    best = F.max_by(F.struct("fetch_id", "requested_at"), F.struct("requested_at", "fetch_id"))
    return valid.groupBy("code").agg(best.alias("b")).select("code", "b.fetch_id", "b.requested_at")


def parse_lines(lines: DataFrame, chosen: DataFrame) -> DataFrame:
    """Bars of the chosen downloads: code, trade_date, the eight measures by position, fetch_id.

    The chosen table has one row per contract and is broadcast under Spark's size threshold.
    """
    data = lines.where((F.col("ln") > 0) & ~F.col("tail")).join(chosen.select("fetch_id"), "fetch_id", "left_semi")
    return data.select(*PARSED_COLUMNS)


class Responses(NamedTuple):
    """The responses of one run, split and checked."""
    lines: DataFrame
    verdicts: DataFrame

    def refresh(self) -> tuple[DataFrame, DataFrame]:
        """The bars of each code's latest valid download, and the codes that have one.

        A valid file without data lines gives its code no bars, which differs from having no file.
        """
        chosen = latest_valid_downloads(self.verdicts)
        return parse_lines(self.lines, chosen), chosen.select("code")


def read_responses(downloads: DataFrame) -> Responses:
    """Splits and checks every body once and writes the typed lines and the verdicts, for jobs that need them several times.

    A file of responses holds far more lines than its size suggests, so the bodies are spread over tasks first.
    """
    lines = cut_lineage(body_lines(downloads.repartition("fetch_id")))
    return Responses(lines, cut_lineage(verdicts_of(lines)))


def read_contract_bars(downloads: DataFrame) -> DataFrame:
    """Bars of each code's latest valid download; invalid bodies are skipped (see `quarantine_downloads`)."""
    lines = body_lines(downloads)
    return Responses(lines, verdicts_of(lines)).refresh()[0]


def valid_download_codes(downloads: DataFrame) -> DataFrame:
    """Codes that have at least one valid download."""
    return download_verdicts(downloads).where(F.col("reason").isNull()).select("code").distinct()


def resume_refresh(selected: DataFrame, downloads: DataFrame) -> DataFrame:
    """Selected contracts still lacking a valid download, with attempts and the latest status.

    A restart fetches only these.
    """
    attempts = downloads.groupBy("code").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("http_status", F.struct("requested_at", "fetch_id")).alias("last_status"))
    missing = selected.select("symbol", "code").join(valid_download_codes(downloads), "code", "left_anti")
    return missing.join(attempts, "code", "left").select(
        "symbol", "code", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"), "last_status")
