"""Licence scan: looks up canonical digests of texts among those of known licences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contango.llm.known_licenses import known
from contango.llm.text import ascii_lower, doc_id, let, shown_id

# Lines that name an owner differ from copy to copy and count as absent. A licence's own sentences can also have
# "copyright" or a list's "(c)" at the start of a line, followed by one of these words or by nothing.
NO_OWNER = ("also|and|are|claims?|disclaimers?|doctrines?|holders?|if|including|in|interests?|is|laws?|licen[cs]es?|like|line|more|"
            "notices?|of|on|or|owners?|ownership|patents?|permissions?|protection|resulting|statements?|the software|then|"
            "those|to|treaty|under|you")
OWNER_LINE = rf"^\W*(?:(?:(?:copyright\b|\(c\)|©)\W*)+(?!(?:{NO_OWNER})\b)\w|all rights reserved).*"
# The notice of a licence text itself and the samples in its appendix are the same in every copy, so they stay.
OWN_NOTICE = (r"copyright\s+(?:\(c\)|©)(?=(?:(?!copyright)[^;]){0,200}?everyone\s+is\s+permitted\s+to\s+copy"
              r"|\W*(?:year|19yy|yyyy)\W+name\s+of\s+author)")
# Equivalent spellings, applied to known and scanned texts alike, after case and punctuation are gone.
SPELLINGS = (("licenc", "licens"), ("our", "or"), ("dgement", "dgment"), ("isation", "ization"), ("ise ", "ize "),
             ("ised ", "ized "), ("per cent", "percent"), ("sub license", "sublicense"), ("non ", "non"),
             ("copyright owner", "copyright holder"), ("https", "http"))
# A notice means the same however it starts.
NOTICE = (r"^ (this (work|software|file|document|text|page|program|project) is )?"
          r"(licensed|released|distributed|published|available) under (the terms of )?(the |an? )?")


def plain_line(line: Column) -> Column:
    """A lower-case line with single spaces for everything but letters and digits; empty if it names an owner."""
    return F.btrim(F.regexp_replace(F.regexp_replace(line, OWNER_LINE, ""), r"[^\p{L}\p{N}]+", " "))


def one_spelling(plain: Column) -> Column:
    """Plain text in one spelling, with one start for all notices."""
    out = F.concat(F.lit(" "), plain, F.lit(" "))
    for a, b in SPELLINGS:
        out = F.replace(out, F.lit(a), F.lit(b))
    return F.btrim(F.regexp_replace(out, NOTICE, " under "))


def digests(text: Column) -> Column:
    """`(line, digest)` of a whole text, with line -1, and of each of its lines, numbered from 0; blank ones have none.

    The whole text is spelled after its lines are joined, so it does not matter where they break.
    """
    digest = lambda s: F.when(s != "", F.sha2(s.cast("binary"), 256))
    lower = F.regexp_replace(ascii_lower(F.coalesce(text, F.lit(""))), OWN_NOTICE, "")
    lines = F.transform(F.split(lower, "\n"), plain_line)
    whole = lambda at: F.array(F.struct(F.lit(-1).alias("line"), digest(one_spelling(
        F.array_join(F.filter(at, lambda s: s != ""), " "))).alias("digest")))
    each = lambda at: F.transform(at, lambda s, i: F.struct(i.alias("line"), digest(one_spelling(s)).alias("digest")))
    return F.filter(let(lines, lambda at: F.concat(whole(at), each(at))), lambda d: d["digest"].isNotNull())


def scan_licenses(docs: DataFrame, licenses: DataFrame | None = None) -> DataFrame:
    """`(doc_id, license_id, whole_text, lines)`: the licences that documents are or name.

    `whole_text` is true if the entire document is the licence, but for case,
    punctuation, copyright lines and spelling; `lines` numbers the lines that are
    a licence or a notice by themselves. `licenses` holds `(license_id, text)`;
    the default is the list in `known_licenses`. Documents without a licence give no row,
    repeated rows one together.
    """
    if licenses is None:
        licenses = docs.sparkSession.createDataFrame(known(), "license_id string, text string")
    index = licenses.select("license_id", F.filter(digests(licenses["text"]), lambda d: d["line"] < 0)[0]["digest"]
                            .alias("digest")).where("digest is not null").distinct()
    parts = docs.select(doc_id(docs).alias("id"), F.inline(digests(docs["text"])))
    return (parts.join(index, "digest").groupBy("id", "license_id")
            .agg(F.max(F.col("line") < 0).alias("whole_text"),
                 F.sort_array(F.collect_set(F.when(F.col("line") >= 0, F.col("line")))).alias("lines"))
            .select(shown_id("id").alias("doc_id"), "license_id", "whole_text", "lines"))
