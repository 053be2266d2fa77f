"""Column expressions for plain text that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = " \t\n\x0b\f\r"
GAP = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NO_ID = (1 << 63) - 1


def doc_id(docs: DataFrame, column: str = "doc_id") -> Column:
    """The id as a long; rows without one get the largest long, so they sort last and never crash a join."""
    return F.coalesce(docs[column].cast("long"), F.lit(NO_ID))


def shown_id(column: str) -> Column:
    """The inverse of `doc_id`: null for rows without an id."""
    return F.when(F.col(column) != NO_ID, F.col(column))


def unused(name: str, columns: list[str]) -> str:
    """`name`, or a longer one if there is such a column."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name = f"{name}_"
    return name


def ascii_lower(c: Column) -> Column:
    """A-Z lower-cased, all other letters as they are. Text that is all ASCII takes the fast built-in."""
    return F.when(F.octet_length(c) == F.length(c), F.lower(c)).otherwise(F.translate(c, UPPER, LOWER))


def let(value: Column, body) -> Column:
    """`body(value)` with `value` computed once a row, however often the body or its lambdas refer to it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(c: Column) -> Column:
    """The maximal runs of characters other than ASCII white space, in order."""
    trimmed = F.btrim(F.coalesce(c, F.lit("")), F.lit(WHITE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, GAP))


def count_words(c: Column) -> Column:
    return F.size(words(c)).cast("long")
