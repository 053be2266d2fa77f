"""Column expressions on contract codes: parse, compose, and derive storage names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contango.schemas import MONTH_LETTERS


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def root_of(code: str | Column) -> Column:
    """All but the last five characters of a code: the root symbol."""
    code = _c(code)
    return F.substring(code, F.lit(1), F.length(code) - 5)


def names_delivery(code: str | Column) -> Column:
    """Whether a stored code ends in a month letter and four digits after at least one more character."""
    return _c(code).rlike(f"(?s)\\A.+[{MONTH_LETTERS}][0-9]{{4}}\\z")


def is_contract_code(code: str | Column) -> Column:
    """Whether a code is a single contract: ASCII letters or digits, a month letter and four digits, nothing else.

    Spreads such as `ESH2018-ESM2018` are not.
    """
    return _c(code).rlike(f"\\A[A-Za-z0-9]+[{MONTH_LETTERS}][0-9]{{4}}\\z")


def code_parts(code: str | Column) -> dict[str, Column]:
    """symbol, month_code and year of a code that ends in a delivery month."""
    code = _c(code)
    return {
        "symbol": root_of(code),
        "month_code": F.substring(code, -5, 1),
        "year": F.substring(code, -4, 4).cast("int"),
    }


def parse_contract_codes(df: DataFrame, code: str = "code") -> DataFrame:
    """Adds symbol, month_code and year parsed from `code` (NULL when it is not a contract code)."""
    return df.withColumns({k: F.when(is_contract_code(code), part) for k, part in code_parts(code).items()})


def contract_code(symbol: str | Column, month_code: str | Column, year: str | Column) -> Column:
    """Root + month letter + four-digit year, e.g. `ESZ2018`."""
    return F.concat(_c(symbol), _c(month_code), F.lpad(_c(year).cast("string"), 4, "0"))


def format_contract_codes(df: DataFrame) -> DataFrame:
    """Adds `code` composed from symbol, month_code and year."""
    return df.withColumn("code", contract_code("symbol", "month_code", "year"))


def fetch_manifest(selected: DataFrame, base_url: str, exchange: str = "CME") -> DataFrame:
    """Source address and storage key of each selected contract.

    The exchange part of the address is fixed, whatever the instrument's
    exchange, and no API key is put in the table.
    """
    symbol = root_of("code")
    return selected.select(
        "code",
        symbol.alias("symbol"),
        F.concat(F.lit(f"{base_url.rstrip('/')}/{exchange}/"), F.col("code"), F.lit(".csv?order=asc")).alias("url"),
        F.concat(F.lit("data/raw_csv/futures/"), symbol, F.lit("/daily/"), F.col("code"), F.lit(".csv")).alias("storage_key"),
    )
