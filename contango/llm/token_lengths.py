"""Token counts of a corpus for every context limit, from an exact histogram of encoded lengths."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The split pattern that belongs to the byte-level BPE rank files. White space at the end of a text is matched first, as the
# match before a word steps back one character and fails on a million of them.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""
# Long stretches of white space, as the pattern understands it.
LONG_GAP = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}+")


def encoding(ranks: bytes, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The tokenizer of a rank file: one line per token, its bytes in base64 and its id."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=pattern, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(n) for token, n in pairs})


def pieces(text: str) -> Iterator[str]:
    """The text, cut before the last character of each long gap within it, where a token begins in any case."""
    start = 0
    for gap in LONG_GAP.finditer(text):
        if gap.end() < len(text):
            yield text[start:gap.end() - 1]
            start = gap.end() - 1
    yield text[start:]


def length_histogram(docs: DataFrame, rank_file: str, pattern: str = PATTERN) -> DataFrame:
    """`(n_tokens, n_docs)`: how many texts of `docs` encode to each length.

    The rank file, a few megabytes, is read once and sent to the tasks. Texts
    are encoded whole; strings of special tokens are ordinary text. Null and
    empty texts have no tokens, repeated rows count each time.
    """
    with open(rank_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(ranks.value, pattern).encode_ordinary
        for b in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([sum(len(encode(p)) for p in pieces(t.as_py() or "")) for t in b.column(0)], pa.int64())], ["n_tokens"])

    lengths = docs.select(docs["text"].cast("string").alias("text")).mapInArrow(run, "n_tokens long")
    return lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """Adds to every length L of a histogram what a context limit of L tokens means for the corpus.

    `docs_from` and `tokens_from` count the documents of at least L tokens and
    their tokens; `truncated_tokens` is the total once every document is cut to
    L tokens. The histogram has one row per different length, at most as many
    as the longest document has tokens, so one task sorts it.
    """
    longest_first = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, 0)
    tokens = F.col("n_tokens") * F.col("n_docs")
    everything = F.sum(tokens).over(Window.orderBy(F.desc("n_tokens")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing))
    return histogram.select(
        "n_tokens", "n_docs", F.sum("n_docs").over(longest_first).alias("docs_from"),
        F.sum(tokens).over(longest_first).alias("tokens_from"), everything.alias("all_tokens")).select(
        "n_tokens", "n_docs", "docs_from", "tokens_from",
        (F.col("all_tokens") - F.col("tokens_from") + F.col("n_tokens") * F.col("docs_from")).alias("truncated_tokens"))


def at_limits(totals: DataFrame, limits: list[int]) -> DataFrame:
    """`(limit, docs_cut, truncated_tokens)` for any context limits, answered from the suffix sums alone."""
    spark = totals.sparkSession
    wanted = spark.createDataFrame([(n,) for n in limits], "limit long")
    above = totals.select("n_tokens", "docs_from", "tokens_from").where(F.col("n_tokens") > 0)
    found = wanted.join(above, F.col("n_tokens") > F.col("limit"), "left").groupBy("limit").agg(
        F.min_by("docs_from", "n_tokens").alias("docs"), F.min_by("tokens_from", "n_tokens").alias("tokens"))
    everything = totals.agg(F.coalesce(F.max("tokens_from"), F.lit(0)).alias("all"))
    docs, tokens = F.coalesce("docs", F.lit(0)), F.coalesce("tokens", F.lit(0))
    return found.join(F.broadcast(everything)).select(
        "limit", docs.alias("docs_cut"), (F.col("all") - tokens + F.col("limit") * docs).alias("truncated_tokens"))


def length_quantile(totals: DataFrame, share: float) -> DataFrame:
    """The smallest length that at least `share` of the documents do not exceed, as one row `n_tokens`."""
    shorter = F.max("docs_from").over(Window.orderBy("n_tokens").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)) - F.col("docs_from") + F.col("n_docs")
    return totals.select("n_tokens", shorter.alias("up_to"), (shorter - F.col("n_docs") + F.col("docs_from")).alias("n")
                         ).where(F.col("up_to") >= F.col("n") * share).agg(F.min("n_tokens").alias("n_tokens"))


def rank_path(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """A rank file in `folder`, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
