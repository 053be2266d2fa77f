"""Removal of lines that many documents share, such as menus, notices and footers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contango.llm.text import WHITE, ascii_lower, let, unused
from contango.session import cut_lineage

# Seeds a second, independent 64-bit hash of a line, so that 128 bits tell lines apart.
SECOND = "line"
# The most frequent shared lines, and the tasks that the rows of each of them are dealt to.
FREQUENT, TASKS = 1000, 256
# Rows without an id are numbered from here on.
LAST = 1 << 62


def _document(docs: DataFrame) -> Column:
    """The id; a row without one gets a number from its text, so that other texts without an id are other documents.

    Such numbers are large, so any row with a usual id comes before them.
    """
    number = F.xxhash64(docs["text"]).bitwiseAND(F.lit(LAST - 1)).bitwiseOR(F.lit(LAST))
    return F.coalesce(docs["doc_id"].cast("long"), number)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def shared_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """Per document that loses lines: `(id, body, drops)`, the sorted positions of the lines to drop.

    Lines are compared without white space at their ends and with A-Z
    lower-cased. A line of at least `min_chars` characters that at least
    `min_docs` documents hold stays in the document with the smallest id only.
    Only hashes cross the shuffle. The count per line is aggregated before it,
    and the rows of the most frequent lines are dealt to many tasks, so a line
    that every document holds makes no task slow. `body` is a hash of the text
    that tells apart different texts under one id.
    """
    line = (docs.select(_document(docs).alias("id"), F.xxhash64("text").alias("body"), F.posexplode(_lines(docs["text"])))
            .select("id", "body", "pos", ascii_lower(F.btrim("col", F.lit(WHITE))).alias("key"))
            .where(F.length("key") >= min_chars)
            .select("id", "body", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(SECOND), "key").alias("h2")))
    if min_docs == 2:  # two different ids exist exactly when the smallest and the largest differ
        many = F.min("id") != F.max("id")
    else:
        many = F.count_distinct("id") >= min_docs
    held = cut_lineage(line.groupBy("h1", "h2").agg(F.min("id").alias("keeper"), many.alias("many"), F.count("*").alias("rows"))
                       .where("many").select("h1", "h2", "keeper", "rows"))
    # Any other line has at most one in FREQUENT of all rows.
    frequent = F.broadcast(held.orderBy(F.desc("rows"), "h1", "h2").limit(FREQUENT).select(
        "h1", "h2", F.lit(TASKS).alias("tasks")))
    tasks = F.coalesce("tasks", F.lit(1))
    dealt = line.join(frequent, ["h1", "h2"], "left").withColumn("task", F.pmod(F.xxhash64("id", "pos"), tasks)).drop("tasks")
    keepers = held.join(frequent, ["h1", "h2"], "left").select(
        "h1", "h2", "keeper", F.explode(F.sequence(F.lit(0).cast("long"), tasks.cast("long") - 1)).alias("task"))
    return (dealt.join(keepers, ["h1", "h2", "task"]).where("id <> keeper")
            .groupBy("id", "body").agg(F.sort_array(F.collect_set("pos")).alias("drops")))


def _kept(lines: Column, drops: Column) -> Column:
    """`lines` without the sorted positions `drops`: the stretches between them, put together in one pass."""
    ends = F.concat(drops, F.array(F.size(lines)))
    return F.flatten(F.transform(ends, lambda end, i: let(
        F.coalesce(F.get(drops, i - 1), F.lit(-1)) + 1, lambda start: F.slice(lines, start + 1, end - start))))


def drop_shared_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """`docs` with its columns as they are, the text without its shared lines, and a struct `line_dedup`.

    The struct holds `n_lines`, the number of lines before, and `n_dropped`.
    Lines are split at line feeds; a null or empty text is one empty line.
    Repeated rows are one document and keep or lose the same lines. Rows without
    an id are one document only if their texts are equal, and come last.
    """
    of, body, places = (unused(name, docs.columns) for name in ("_drop_id", "_drop_body", "_drops"))
    drops = shared_lines(docs.select("doc_id", "text"), min_chars, min_docs).withColumnsRenamed(
        {"id": of, "body": body, "drops": places})
    joined = docs.join(drops, (_document(docs) == F.col(of)) & (F.xxhash64(docs["text"]) == F.col(body)), "left")
    none = F.array().cast("array<int>")
    size = F.size(_lines(F.col("text")))
    text = F.when(F.col(places).isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(let(
        _lines(F.col("text")), lambda lines: _kept(lines, F.col(places))), "\n"))
    info = F.struct(size.cast("long").alias("n_lines"),
                    F.size(F.coalesce(places, none)).cast("long").alias("n_dropped"))
    return joined.select(*[docs[c] for c in docs.columns if c not in ("text", "line_dedup")], text.alias("text"),
                         info.alias("line_dedup")).select(*docs.columns, *[
                             c for c in ("line_dedup",) if c not in docs.columns])


def line_report(docs: DataFrame, min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """`(doc_id, n_lines, n_dropped, kept_sha256)` of every row; the digest is that of the text that stays."""
    out = drop_shared_lines(docs.select("doc_id", "text"), min_chars, min_docs)
    return out.select(F.col("doc_id").cast("long").alias("doc_id"), "line_dedup.*",
                      F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
